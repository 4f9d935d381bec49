-- Catalog products matching each search text (trimmed, lower-cased, literal substring of SKU or name).
WITH q AS (SELECT query_id, lower(regexp_replace(text, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g')) AS t FROM product_searches)
SELECT q.query_id, CAST(COUNT(p.id) AS BIGINT) AS match_count
FROM q LEFT JOIN pos_products p
  ON q.t IS NULL OR q.t = '' OR contains(lower(p.sku), q.t) OR contains(lower(p.name), q.t)
GROUP BY q.query_id
