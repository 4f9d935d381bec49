-- Products that share their name, apart from case and white space, with one of a lower id.
WITH n AS (
  SELECT id, stock, lower(regexp_replace(regexp_replace(name, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g'),
                                         '[\t\n\x0B\f\r\p{Z}\x{FEFF}]+', ' ', 'g')) AS name FROM pos_products
), k AS (SELECT *, MIN(id) OVER (PARTITION BY name) AS kept_id FROM n WHERE name <> '')
SELECT k.id AS product_id, kept_id, stock AS moved_stock, (SELECT COUNT(*) FROM pos_sale_items i WHERE i.product_id = k.id) AS moved_lines
FROM k WHERE k.id <> kept_id
