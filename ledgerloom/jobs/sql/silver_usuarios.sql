-- Clean users: trimmed names, full name, role label, digit-only phone.
WITH pages AS (
    SELECT * FROM catalog_pages
    WHERE endpoint = '/users' AND run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok') AND json_valid(body)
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
), b AS (
    SELECT *, trim(json_extract_string(r, '$.name'), ' ') AS n, trim(json_extract_string(r, '$.lastName'), ' ') AS a,
           CASE WHEN json_type(r, '$.role') <> 'NULL' THEN CAST(json_extract(r, '$.role') AS VARCHAR) END AS role_json
    FROM cur
)
SELECT id AS api_id, n AS nombre, a AS apellido,
       concat_ws(' ', nullif(n, ''), nullif(a, '')) AS nombre_completo,
       json_extract_string(r, '$.email') AS email,
       json_extract_string(r, '$.username') AS nombre_usuario,
       CASE WHEN json_type(r, '$.role') = 'OBJECT' THEN json_extract_string(r, '$.role.name') ELSE role_json END AS rol,
       json_extract_string(r, '$.position') AS cargo,
       nullif(regexp_replace(trim(json_extract_string(r, '$.phone'), ' '), '[^0-9]', '', 'g'), '') AS telefono,
       nullif(trim(json_extract_string(r, '$.phoneCode'), ' '), '') AS codigo_telefono,
       json_extract_string(r, '$.language') AS idioma,
       json_extract_string(r, '$.status') AS estado,
       received_at AS api_sync_at
FROM b
