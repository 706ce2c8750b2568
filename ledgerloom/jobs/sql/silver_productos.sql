-- Clean products: 80-character name, reference, main and second price, cost, stock, unit, VAT flag.
WITH landed AS (
    SELECT f.*, json_extract_string(f.record, '$.id') AS id
    FROM feed_products f
    WHERE f.run_id IN (SELECT run_id FROM sync_runs WHERE status = 'ok')
      AND json_valid(f.record) AND json_type(f.record) = 'OBJECT'
), cur AS (
    SELECT * FROM landed WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC, batch_id DESC, position DESC) = 1
), prices AS (
    SELECT c.id, CAST(p.key AS INTEGER) AS pos, json_extract_string(p.value, '$.main') AS main,
           TRY_CAST(nullif(json_extract_string(p.value, '$.price'), '') AS DECIMAL(18, 6)) AS price
    FROM cur c, json_each(json_extract(c.record, '$.price')) p
    WHERE json_type(c.record, '$.price') = 'ARRAY'
), firsts AS (
    SELECT id,
           (list(price ORDER BY pos) FILTER (WHERE main = 'true'))[1] AS p1,
           (list(price ORDER BY pos) FILTER (WHERE main = 'false'))[1] AS p2
    FROM prices GROUP BY id
), itbis AS (
    SELECT c.id, bool_or(json_extract_string(t.value, '$.type') = 'ITBIS') AS has
    FROM cur c, json_each(json_extract(c.record, '$.tax')) t
    WHERE json_type(c.record, '$.tax') = 'ARRAY'
    GROUP BY c.id
)
SELECT c.id AS api_id,
       substr(trim(json_extract_string(c.record, '$.name'), ' '), 1, 80) AS nombre,
       json_extract_string(c.record, '$.description') AS descripcion,
       json_extract_string(c.record, '$.type') AS tipo,
       json_extract_string(c.record, '$.itemType') AS tipo_item,
       json_extract_string(c.record, '$.status') AS estado,
       CASE WHEN json_type(c.record, '$.reference') = 'OBJECT'
            THEN nullif(trim(json_extract_string(c.record, '$.reference.reference'), ' '), '') END AS referencia,
       CAST(coalesce(f.p1, 0) AS DECIMAL(18, 6)) AS precio_1,
       f.p2 AS precio_2,
       coalesce(TRY_CAST(nullif(json_extract_string(c.record, '$.inventory.unitCost'), '') AS DECIMAL(18, 6)), 0) AS costo,
       TRY_CAST(nullif(json_extract_string(c.record, '$.inventory.availableQuantity'), '') AS DECIMAL(18, 6)) AS stock_disponible,
       nullif(trim(json_extract_string(c.record, '$.inventory.unit'), ' '), '') AS unidad,
       coalesce(i.has, false) AS tiene_itbis,
       json_extract_string(c.record, '$.itemCategory.id') AS categoria_id,
       c.received_at AS api_sync_at
FROM cur c LEFT JOIN firsts f ON f.id = c.id LEFT JOIN itbis i ON i.id = c.id
