-- Void outcomes: admins only, valid and existing sales, once per sale, no unknown products on its lines.
WITH r AS (SELECT DISTINCT ON (seq) * FROM sale_requests WHERE op = 'void' ORDER BY seq),
s AS (
  SELECT i.sale_id, bool_or(p.id IS NULL) AS has_unknown, CAST(SUM(i.qty) AS BIGINT) AS units
  FROM pos_sale_items i LEFT JOIN pos_products p ON p.id = i.product_id GROUP BY i.sale_id
),
e AS (
  SELECT r.*, (r.sale_id IN (SELECT id FROM pos_sales)) AS found,
         COALESCE(s.has_unknown, false) AS unknown, COALESCE(s.units, 0) AS units
  FROM r LEFT JOIN s ON s.sale_id = r.sale_id
),
k AS (
  SELECT e.*, COALESCE(actor_role = 'admin', false) AND sale_id > 0 AND found AS eligible FROM e
),
f AS (
  SELECT k.*, CASE WHEN eligible THEN row_number() OVER (PARTITION BY sale_id, eligible ORDER BY seq) END AS rn FROM k
),
j AS (
  SELECT seq, sale_id, units,
    CASE WHEN NOT COALESCE(actor_role = 'admin', false) THEN 'FORBIDDEN'
         WHEN sale_id IS NULL OR sale_id <= 0 THEN 'INVALID_ID'
         WHEN NOT found THEN 'NOT_FOUND'
         WHEN rn > 1 AND NOT unknown THEN 'NOT_FOUND'
         WHEN unknown THEN 'UNKNOWN_PRODUCT' END AS reason
  FROM f
)
SELECT seq, sale_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN units END AS returned_units
FROM j
