-- Sales per calendar month from the landed invoice feed: non-void counts and sums, voided count.
WITH landed AS (
    SELECT f.*, json_extract_string(f.record, '$.id') AS id
    FROM feed_invoices f
    WHERE f.run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok')
      AND json_valid(f.record) AND json_type(f.record) = 'OBJECT'
), cur AS (
    SELECT * FROM landed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, batch_id DESC, position DESC) = 1
), typed AS (
    SELECT json_extract_string(record, '$.status') AS estado,
           CASE WHEN regexp_full_match(json_extract_string(record, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(json_extract_string(record, '$.date') AS DATE) END AS fecha,
           CASE WHEN json_type(record, '$.total') = 'BOOLEAN'
                     THEN CAST(CAST(json_extract_string(record, '$.total') = 'true' AS INTEGER) AS DECIMAL(18, 6))
                WHEN json_type(record, '$.total') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract_string(record, '$.total') AS DECIMAL(18, 6)) END AS total,
           CASE WHEN json_type(record, '$.subtotal') = 'BOOLEAN'
                     THEN CAST(CAST(json_extract_string(record, '$.subtotal') = 'true' AS INTEGER) AS DECIMAL(18, 6))
                WHEN json_type(record, '$.subtotal') IN ('VARCHAR', 'DOUBLE', 'BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract_string(record, '$.subtotal') AS DECIMAL(18, 6)) END AS subtotal,
           CASE WHEN regexp_full_match(CAST(json_extract(record, '$.tax') AS VARCHAR), '-?[0-9]+(\.[0-9]+)?')
                THEN TRY_CAST(CAST(json_extract(record, '$.tax') AS VARCHAR) AS DECIMAL(18, 6)) END AS impuesto_monto
    FROM cur
)
SELECT CAST(date_trunc('month', fecha) AS DATE) AS month,
       count(*) FILTER (WHERE coalesce(estado <> 'void', true)) AS invoices,
       CAST(coalesce(sum(subtotal) FILTER (WHERE coalesce(estado <> 'void', true)), 0) AS DECIMAL(28, 6)) AS subtotal,
       CAST(coalesce(sum(impuesto_monto) FILTER (WHERE coalesce(estado <> 'void', true)), 0) AS DECIMAL(28, 6)) AS impuesto,
       CAST(coalesce(sum(total) FILTER (WHERE coalesce(estado <> 'void', true)), 0) AS DECIMAL(28, 6)) AS total,
       count(*) FILTER (WHERE estado = 'void') AS void_invoices
FROM typed GROUP BY 1
