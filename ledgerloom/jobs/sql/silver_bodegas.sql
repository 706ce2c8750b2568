-- Clean warehouses: trimmed name, lenient default flag, cost centre.
WITH pages AS (
    SELECT * FROM catalog_pages
    WHERE endpoint = '/warehouses' AND run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok') AND json_valid(body)
), chosen AS (
    SELECT batch_id, received_at,
           CASE WHEN json_type(body) = 'ARRAY' THEN body
                WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.data')
                     THEN CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN CAST(json_extract(body, '$.data') AS VARCHAR) END
                WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.results')
                     THEN CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN CAST(json_extract(body, '$.results') AS VARCHAR) END
           END AS arr
    FROM pages
), recs AS (
    SELECT c.batch_id, c.received_at, CAST(e.key AS INTEGER) AS position, e.value AS r,
           json_extract_string(e.value, '$.id') AS id
    FROM chosen c, json_each(c.arr) e
    WHERE json_type(e.value) = 'OBJECT'
), cur AS (
    SELECT * FROM recs WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, batch_id DESC, position DESC) = 1
)
SELECT id AS api_id, trim(json_extract_string(r, '$.name'), ' ') AS nombre,
       CASE json_type(r, '$.isDefault')
            WHEN 'VARCHAR' THEN lower(json_extract_string(r, '$.isDefault')) IN ('true', '1', 'yes', 'si')
            WHEN 'BOOLEAN' THEN json_extract_string(r, '$.isDefault') = 'true'
            WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(r, '$.isDefault') AS DOUBLE) <> 0
            WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(r, '$.isDefault') AS DOUBLE) <> 0
            WHEN 'DOUBLE' THEN TRY_CAST(json_extract_string(r, '$.isDefault') AS DOUBLE) <> 0
            WHEN 'ARRAY' THEN json_array_length(json_extract(r, '$.isDefault')) > 0
            WHEN 'OBJECT' THEN CAST(json_extract(r, '$.isDefault') AS VARCHAR) <> '{}'
       END AS es_principal,
       json_extract_string(r, '$.costCenter.id') AS centro_costo_id,
       json_extract_string(r, '$.status') AS estado,
       received_at AS api_sync_at
FROM cur
