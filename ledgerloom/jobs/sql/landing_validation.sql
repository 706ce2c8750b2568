-- Landed feed rows that fail a check, first reason first, with their number of copies.
WITH rows AS (
    SELECT 'feed_contacts' AS feed, batch_id, position, run_id, record FROM feed_contacts
    UNION ALL SELECT 'feed_products', batch_id, position, run_id, record FROM feed_products
    UNION ALL SELECT 'feed_invoices', batch_id, position, run_id, record FROM feed_invoices
    UNION ALL SELECT 'feed_estimates', batch_id, position, run_id, record FROM feed_estimates
    UNION ALL SELECT 'feed_bills', batch_id, position, run_id, record FROM feed_bills
    UNION ALL SELECT 'feed_payments', batch_id, position, run_id, record FROM feed_payments
    UNION ALL SELECT 'feed_documents', batch_id, position, run_id, record FROM feed_documents
), grouped AS (
    SELECT feed, batch_id, position, any_value(run_id) AS run_id, any_value(record) AS record, count(*) AS copies
    FROM rows GROUP BY feed, batch_id, position
), checked AS (
    SELECT g.*, CASE
        WHEN record IS NULL OR NOT json_valid(record) OR json_type(record) <> 'OBJECT' THEN 'unparsable'
        WHEN json_type(record, '$.id') IS NULL OR json_type(record, '$.id') = 'NULL' THEN 'no_key'
        WHEN coalesce(s.status <> 'ok', true) THEN 'run_not_ok'
        WHEN copies > 1 THEN 'replayed' END AS reason
    FROM grouped g LEFT JOIN sync_runs s ON s.run_id = g.run_id
)
SELECT feed, batch_id, position, reason, copies FROM checked WHERE reason IS NOT NULL
