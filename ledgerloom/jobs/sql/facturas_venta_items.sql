-- Sales invoice lines: one row per element of the current invoice's items array.
WITH landed AS (
    SELECT f.*, json_extract_string(f.record, '$.id') AS id
    FROM feed_invoices f
    WHERE f.run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok')
      AND json_valid(f.record) AND json_type(f.record) = 'OBJECT'
), cur AS (
    SELECT * FROM landed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, batch_id DESC, position DESC) = 1
), elems AS (
    SELECT c.id AS factura_api_id, CAST(e.key AS BIGINT) + 1 AS linea, e.value AS el
    FROM cur c, json_each(json_extract(c.record, '$.items')) e
    WHERE json_type(c.record, '$.items') = 'ARRAY'
)
SELECT factura_api_id, linea,
       CASE WHEN regexp_full_match(json_extract_string(el, '$.id'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(el, '$.id') AS INTEGER) END AS item_id,
       nullif(json_extract_string(el, '$.name'), '') AS nombre,
       nullif(json_extract_string(el, '$.unit'), '') AS unidad,
       nullif(json_extract_string(el, '$.reference'), '') AS referencia,
       nullif(json_extract_string(el, '$.itemType'), '') AS tipo_item,
       nullif(json_extract_string(el, '$.description'), '') AS descripcion,
       TRY_CAST(nullif(json_extract_string(el, '$.quantity'), '') AS DECIMAL(18, 6)) AS cantidad,
       TRY_CAST(nullif(json_extract_string(el, '$.price'), '') AS DECIMAL(18, 6)) AS precio_unitario,
       CASE WHEN json_type(el, '$.discount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 THEN TRY_CAST(json_extract_string(el, '$.discount') AS DECIMAL(18, 6))
            WHEN json_type(el, '$.discount') = 'OBJECT'
                 THEN TRY_CAST(nullif(json_extract_string(el, '$.discount.percentage'), '') AS DECIMAL(18, 6))
       END AS descuento_porcentaje,
       CASE WHEN json_type(el, '$.discount') = 'OBJECT'
                 THEN TRY_CAST(nullif(json_extract_string(el, '$.discount.value'), '') AS DECIMAL(18, 6))
            ELSE TRY_CAST(nullif(json_extract_string(el, '$.discountAmount'), '') AS DECIMAL(18, 6))
       END AS descuento_monto,
       TRY_CAST(nullif(json_extract_string(el, '$.total'), '') AS DECIMAL(18, 6)) AS total,
       nullif(json_extract_string(el, '$.discountType'), '') AS tipo_descuento,
       nullif(json_extract_string(el, '$.idItemRemission'), '') AS id_item_remission
FROM elems
