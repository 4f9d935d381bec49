-- In-stock matches per search text and the first of them by name, then id.
WITH q AS (SELECT query_id, lower(regexp_replace(text, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g')) AS t FROM product_searches),
p AS (SELECT * FROM pos_products WHERE stock > 0)
SELECT q.query_id, CAST(COUNT(p.id) AS BIGINT) AS match_count, arg_min(p.id, (p.name, p.id)) AS first_product_id
FROM q LEFT JOIN p
  ON q.t IS NULL OR q.t = '' OR contains(lower(p.sku), q.t) OR contains(lower(p.name), q.t)
GROUP BY q.query_id
