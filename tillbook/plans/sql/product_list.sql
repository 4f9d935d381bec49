-- The catalog ordered by name (bytewise), then id.
SELECT CAST(row_number() OVER (ORDER BY name, id) AS BIGINT) AS position, id, sku, name, price, stock
FROM pos_products
