-- Contacts whose latest received state carries an older update time than an earlier state.
WITH landed AS (
    SELECT f.*, json_extract_string(f.record, '$.id') AS id,
           TRY_CAST(json_extract_string(f.record, '$.updated_at') AS TIMESTAMPTZ) AS updated_at
    FROM feed_contacts f
    WHERE f.run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok')
      AND json_valid(f.record) AND json_type(f.record) = 'OBJECT'
), cur AS (
    SELECT * FROM landed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, batch_id DESC, position DESC) = 1
), newest AS (
    SELECT * FROM landed WHERE id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, received_at DESC, batch_id DESC, position DESC) = 1
)
SELECT c.id, c.updated_at AS current_updated_at, c.received_at AS current_received_at,
       n.updated_at AS newest_updated_at, n.received_at AS newest_received_at
FROM cur c JOIN newest n ON n.id = c.id
WHERE c.updated_at IS NULL OR c.updated_at < n.updated_at
