-- Product delete outcomes.
WITH r AS (SELECT DISTINCT ON (seq) * FROM catalog_requests WHERE op = 'delete' ORDER BY seq),
f AS (
  SELECT r.*, id IN (SELECT product_id FROM pos_sale_items) AS used, id IN (SELECT id FROM pos_products) AS found FROM r
), k AS (
  SELECT f.*, COALESCE(id > 0 AND NOT used AND found, false) AS eligible FROM f
), n AS (
  SELECT k.*, CASE WHEN eligible THEN row_number() OVER (PARTITION BY id, eligible ORDER BY seq) END AS rn FROM k
), j AS (
  SELECT seq, id, CASE WHEN id IS NULL OR id <= 0 THEN 'INVALID_ID' WHEN used THEN 'IN_USE'
                       WHEN NOT found OR rn > 1 THEN 'NOT_FOUND' END AS reason FROM n
)
SELECT seq, id AS product_id, reason IS NULL AS accepted, reason FROM j
