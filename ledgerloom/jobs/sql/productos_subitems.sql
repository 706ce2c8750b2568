-- Kit components of each product, one level deep, in array order.
WITH landed AS (
    SELECT f.*, json_extract_string(f.record, '$.id') AS id
    FROM feed_products f
    WHERE f.run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok')
      AND json_valid(f.record) AND json_type(f.record) = 'OBJECT'
), cur AS (
    SELECT * FROM landed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, batch_id DESC, position DESC) = 1
), el AS (
    SELECT c.id, CAST(s.key AS BIGINT) + 1 AS linea, s.value AS e
    FROM cur c, json_each(json_extract(c.record, '$.subitems')) s
    WHERE json_type(c.record, '$.subitems') = 'ARRAY'
)
SELECT id AS producto_api_id, linea,
       TRY_CAST(nullif(json_extract_string(e, '$.quantity'), '') AS DECIMAL(18, 6)) AS cantidad,
       TRY_CAST(nullif(json_extract_string(e, '$.price'), '') AS DECIMAL(18, 6)) AS precio,
       json_extract_string(e, '$.item.id') AS subitem_id,
       nullif(json_extract_string(e, '$.item.name'), '') AS nombre,
       nullif(json_extract_string(e, '$.item.type'), '') AS tipo,
       nullif(json_extract_string(e, '$.item.status'), '') AS estado,
       nullif(json_extract_string(e, '$.item.reference'), '') AS referencia,
       nullif(json_extract_string(e, '$.item.description'), '') AS descripcion,
       TRY_CAST(nullif(json_extract_string(e, '$.item.inventory.availableQuantity'), '') AS DECIMAL(18, 6)) AS stock_disponible,
       nullif(json_extract_string(e, '$.item.inventory.unit'), '') AS unidad,
       TRY_CAST(nullif(json_extract_string(e, '$.item.inventory.unitCost'), '') AS DECIMAL(18, 6)) AS costo_unitario
FROM el
