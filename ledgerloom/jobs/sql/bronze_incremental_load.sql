-- Gate figures of the incremental runs of 2026-06-15 against the keys stored before that day.
WITH rows AS (
    SELECT '/contacts' AS endpoint, run_id, record FROM feed_contacts
    UNION ALL SELECT '/items', run_id, record FROM feed_products
    UNION ALL SELECT '/invoices', run_id, record FROM feed_invoices
    UNION ALL SELECT '/estimates', run_id, record FROM feed_estimates
    UNION ALL SELECT '/bills', run_id, record FROM feed_bills
    UNION ALL SELECT '/payments', run_id, record FROM feed_payments
    UNION ALL SELECT endpoint, run_id, record FROM feed_documents
), valid AS (
    SELECT r.endpoint, r.run_id, s.started_at, json_extract_string(r.record, '$.id') AS id
    FROM rows r JOIN sync_runs s ON s.run_id = r.run_id
    WHERE s.status = 'ok' AND json_valid(r.record) AND json_type(r.record) = 'OBJECT'
), stored AS (
    SELECT DISTINCT endpoint, id FROM valid
    WHERE id IS NOT NULL AND started_at < TIMESTAMPTZ '2026-06-15 00:00:00+00'
), day_runs AS (
    SELECT * FROM sync_runs
    WHERE mode = 'incremental' AND started_at >= TIMESTAMPTZ '2026-06-15 00:00:00+00'
      AND started_at < TIMESTAMPTZ '2026-06-16 00:00:00+00'
), gated AS (
    SELECT d.run_id, d.endpoint, d.status,
           (SELECT count(*) FROM stored s WHERE s.endpoint = d.endpoint) AS stored_before,
           d.source_total
    FROM day_runs d
), figures AS (
    SELECT g.*, coalesce(g.source_total <= g.stored_before, false) AS skipped,
           (SELECT count(DISTINCT v.id) FROM valid v WHERE v.run_id = g.run_id AND v.id IS NOT NULL) AS ids,
           (SELECT count(DISTINCT v.id) FROM valid v WHERE v.run_id = g.run_id AND v.id IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.endpoint = v.endpoint AND s.id = v.id)) AS new_ids
    FROM gated g
)
SELECT endpoint, run_id, stored_before, skipped,
       CASE WHEN status = 'ok' AND NOT skipped THEN ids ELSE 0 END AS upserted,
       stored_before + CASE WHEN status = 'ok' AND NOT skipped THEN new_ids ELSE 0 END AS rows_after
FROM figures
