-- Purchase bill lines: elements of purchases.categories when purchases is an object.
WITH landed AS (
    SELECT f.*, json_extract_string(f.record, '$.id') AS id
    FROM feed_bills f
    WHERE f.run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok')
      AND json_valid(f.record) AND json_type(f.record) = 'OBJECT'
), cur AS (
    SELECT * FROM landed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, batch_id DESC, position DESC) = 1
), el AS (
    SELECT c.id, CAST(s.key AS BIGINT) + 1 AS linea, s.value AS e
    FROM cur c, json_each(json_extract(c.record, '$.purchases.categories')) s
    WHERE json_type(c.record, '$.purchases') = 'OBJECT' AND json_type(c.record, '$.purchases.categories') = 'ARRAY'
)
SELECT id AS factura_compra_api_id, linea,
       CASE WHEN regexp_full_match(json_extract_string(e, '$.id'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(e, '$.id') AS INTEGER) END AS item_id,
       nullif(json_extract_string(e, '$.name'), '') AS nombre,
       TRY_CAST(nullif(json_extract_string(e, '$.quantity'), '') AS DECIMAL(18, 6)) AS cantidad,
       TRY_CAST(nullif(json_extract_string(e, '$.price'), '') AS DECIMAL(18, 6)) AS precio_unitario,
       CASE WHEN json_type(e, '$.discount') = 'OBJECT'
                 THEN TRY_CAST(nullif(json_extract_string(e, '$.discount.percentage'), '') AS DECIMAL(18, 6))
            ELSE TRY_CAST(nullif(json_extract_string(e, '$.discount'), '') AS DECIMAL(18, 6)) END AS descuento,
       TRY_CAST(nullif(json_extract_string(e, '$.subtotal'), '') AS DECIMAL(18, 6)) AS subtotal,
       TRY_CAST(nullif(json_extract_string(e, '$.taxAmount'), '') AS DECIMAL(18, 6)) AS monto_impuesto,
       TRY_CAST(nullif(json_extract_string(e, '$.total'), '') AS DECIMAL(18, 6)) AS total,
       nullif(json_extract_string(e, '$.observations'), '') AS observaciones
FROM el
