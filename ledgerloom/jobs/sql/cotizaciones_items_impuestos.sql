-- Taxes of quote lines with the strict deductible flag.
WITH landed AS (
    SELECT f.*, json_extract_string(f.record, '$.id') AS id
    FROM feed_estimates f
    WHERE f.run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok')
      AND json_valid(f.record) AND json_type(f.record) = 'OBJECT'
), cur AS (
    SELECT * FROM landed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, batch_id DESC, position DESC) = 1
), lines AS (
    SELECT c.id, CAST(e.key AS BIGINT) + 1 AS item_linea, e.value AS el
    FROM cur c, json_each(json_extract(c.record, '$.items')) e
    WHERE json_type(c.record, '$.items') = 'ARRAY'
), taxes AS (
    SELECT l.id, l.item_linea, CAST(t.key AS BIGINT) + 1 AS impuesto_linea, t.value AS tx
    FROM lines l, json_each(json_extract(l.el, '$.tax')) t
    WHERE json_type(l.el, '$.tax') = 'ARRAY'
)
SELECT id AS cotizacion_api_id, item_linea, impuesto_linea,
       json_extract_string(tx, '$.id') AS impuesto_id,
       nullif(json_extract_string(tx, '$.name'), '') AS nombre,
       nullif(json_extract_string(tx, '$.type'), '') AS tipo,
       TRY_CAST(nullif(json_extract_string(tx, '$.amount'), '') AS DECIMAL(18, 6)) AS monto,
       nullif(json_extract_string(tx, '$.percentage'), '') AS porcentaje,
       nullif(json_extract_string(tx, '$.status'), '') AS estado,
       CASE json_extract_string(tx, '$.deductible') WHEN 'true' THEN true WHEN 'false' THEN false END AS deducible,
       nullif(json_extract_string(tx, '$.description'), '') AS descripcion
FROM taxes
