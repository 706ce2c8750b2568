-- Newest record per catalog endpoint and key, from response pages of ok runs.
WITH pages AS (
    SELECT * FROM catalog_pages
    WHERE run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok') AND json_valid(body)
), chosen AS (
    SELECT batch_id, endpoint, received_at,
           CASE WHEN endpoint = '/company' THEN CASE WHEN json_type(body) = 'OBJECT' THEN '[' || body || ']' END
                WHEN json_type(body) = 'ARRAY' THEN body
                WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.data')
                     THEN CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN CAST(json_extract(body, '$.data') AS VARCHAR) END
                WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.results')
                     THEN CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN CAST(json_extract(body, '$.results') AS VARCHAR) END
           END AS arr
    FROM pages
), recs AS (
    SELECT c.batch_id, c.endpoint, c.received_at, CAST(e.key AS INTEGER) AS position, e.value AS record,
           CASE WHEN c.endpoint = '/company' THEN '1'
                WHEN c.endpoint = '/currencies' THEN json_extract_string(e.value, '$.code')
                ELSE json_extract_string(e.value, '$.id') END AS id
    FROM chosen c, json_each(c.arr) e
    WHERE json_type(e.value) = 'OBJECT'
)
SELECT endpoint, id, json_extract_string(record, '$.name') AS nombre, json_extract_string(record, '$.status') AS estado,
       CAST(record AS VARCHAR) AS registro, received_at AS sincronizado_en
FROM recs WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY endpoint, id ORDER BY received_at DESC, batch_id DESC, position DESC) = 1
