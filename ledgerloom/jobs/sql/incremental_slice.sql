-- Current records an incremental sync at 2026-06-15 12:00 UTC would load (created on or after the cursor day).
WITH cursor AS (
    SELECT CAST(coalesce(max(finished_at) FILTER (WHERE mode = 'incremental'),
                         max(finished_at) FILTER (WHERE mode = 'full'),
                         TIMESTAMPTZ '2026-06-15 12:00:00+00' - INTERVAL 8 HOURS) AS DATE) AS d
    FROM sync_runs WHERE status = 'ok' AND finished_at < TIMESTAMPTZ '2026-06-15 12:00:00+00'
), rows AS (
    SELECT '/contacts' AS endpoint, batch_id, run_id, position, received_at, record FROM feed_contacts
    UNION ALL SELECT '/items', batch_id, run_id, position, received_at, record FROM feed_products
    UNION ALL SELECT '/invoices', batch_id, run_id, position, received_at, record FROM feed_invoices
    UNION ALL SELECT '/estimates', batch_id, run_id, position, received_at, record FROM feed_estimates
    UNION ALL SELECT '/bills', batch_id, run_id, position, received_at, record FROM feed_bills
    UNION ALL SELECT '/payments', batch_id, run_id, position, received_at, record FROM feed_payments
    UNION ALL SELECT endpoint, batch_id, run_id, position, received_at, record FROM feed_documents
), valid AS (
    SELECT *, json_extract_string(record, '$.id') AS id FROM rows
    WHERE received_at < TIMESTAMPTZ '2026-06-15 12:00:00+00'
      AND run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok')
      AND json_valid(record) AND json_type(record) = 'OBJECT'
), cur AS (
    SELECT * FROM valid WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY endpoint, id ORDER BY received_at DESC, batch_id DESC, position DESC) = 1
), dated AS (
    SELECT endpoint, id,
           CASE WHEN endpoint = '/contacts'
                    THEN CAST(TRY_CAST(json_extract_string(record, '$.created_at') AS TIMESTAMPTZ) AS DATE)
                WHEN endpoint = '/recurring-payments'
                    THEN CASE WHEN regexp_full_match(json_extract_string(record, '$.startDate'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                              THEN TRY_CAST(json_extract_string(record, '$.startDate') AS DATE) END
                ELSE CASE WHEN regexp_full_match(json_extract_string(record, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          THEN TRY_CAST(json_extract_string(record, '$.date') AS DATE) END END AS created
    FROM cur
)
SELECT endpoint, id, (SELECT d FROM cursor) AS cursor_date
FROM dated
WHERE NOT EXISTS (SELECT 1 FROM dated WHERE endpoint = '/invoices')
   OR endpoint = '/items' OR created >= (SELECT d FROM cursor)
