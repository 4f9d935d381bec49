-- Basket shape, user and method checks of distinct checkout requests.
WITH r AS (SELECT DISTINCT ON (seq) * FROM sale_requests WHERE op = 'create' ORDER BY seq),
m AS (SELECT *, CASE WHEN payment_method IS NULL OR payment_method = '' THEN 'tunai' ELSE lower(payment_method) END AS method FROM r)
SELECT seq, method,
  CASE WHEN items IS NULL OR len(items) = 0 THEN 'EMPTY_CART'
       WHEN len(list_filter(items, lambda x: NOT COALESCE(x.product_id > 0 AND x.qty > 0 AND x.qty = floor(x.qty) AND x.qty < 9.2e18, false))) > 0 THEN 'INVALID_ITEM'
       WHEN actor_id IS NULL OR actor_id <= 0 THEN 'INVALID_USER'
       WHEN method NOT IN ('tunai', 'qris') THEN 'INVALID_METHOD'
  END AS reason
FROM m
