-- Per incremental run: the reported total against the keys stored before the run started.
WITH rows AS (
    SELECT '/contacts' AS endpoint, run_id, received_at, record FROM feed_contacts
    UNION ALL SELECT '/items', run_id, received_at, record FROM feed_products
    UNION ALL SELECT '/invoices', run_id, received_at, record FROM feed_invoices
    UNION ALL SELECT '/estimates', run_id, received_at, record FROM feed_estimates
    UNION ALL SELECT '/bills', run_id, received_at, record FROM feed_bills
    UNION ALL SELECT '/payments', run_id, received_at, record FROM feed_payments
    UNION ALL SELECT endpoint, run_id, received_at, record FROM feed_documents
), valid AS (
    SELECT endpoint, received_at, json_extract_string(record, '$.id') AS id FROM rows
    WHERE run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok')
      AND json_valid(record) AND json_type(record) = 'OBJECT'
), seen AS (
    SELECT endpoint, id, min(received_at) AS first_seen FROM valid WHERE id IS NOT NULL GROUP BY endpoint, id
), counted AS (
    SELECT r.run_id, r.endpoint, r.source_total,
           (SELECT count(*) FROM seen s WHERE s.endpoint = r.endpoint AND s.first_seen < r.started_at) AS local_n
    FROM sync_runs r WHERE r.mode = 'incremental'
)
SELECT run_id, endpoint, source_total AS source_n, local_n,
       source_total IS NULL OR source_total > local_n AS changed
FROM counted
