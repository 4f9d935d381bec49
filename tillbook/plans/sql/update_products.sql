-- Product update outcomes.
WITH RECURSIVE r AS (SELECT DISTINCT ON (seq) * FROM catalog_requests WHERE op = 'update' ORDER BY seq),
c AS (
  SELECT seq, id, regexp_replace(sku, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS sku,
         regexp_replace(name, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS name,
         CASE WHEN COALESCE(price, 0) >= 0 AND COALESCE(price, 0) = floor(COALESCE(price, 0)) AND COALESCE(price, 0) < 9.2e18
              THEN 1 END AS price_ok,
         CASE WHEN COALESCE(stock, 0) >= 0 AND COALESCE(stock, 0) = floor(COALESCE(stock, 0)) AND COALESCE(stock, 0) < 9.2e18
              THEN 1 END AS stock_ok
  FROM r
), f AS (
  SELECT c.*,
    CASE WHEN id IS NULL OR id <= 0 THEN 'INVALID_ID'
         WHEN sku IS NULL OR sku = '' OR name IS NULL OR name = '' THEN 'MISSING_FIELD'
         WHEN price_ok IS NULL THEN 'INVALID_PRICE' WHEN stock_ok IS NULL THEN 'INVALID_STOCK'
         WHEN id NOT IN (SELECT id FROM pos_products) THEN 'NOT_FOUND'
    END AS pre0
  FROM c
), req AS (
  SELECT f.*, EXISTS (SELECT 1 FROM pos_products x WHERE x.sku = f.sku AND x.id <> f.id) AS owned,
         row_number() OVER (ORDER BY seq) AS k
  FROM f
), walk(k, seq, id, reason, ids, keys) AS (
  SELECT CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
         CAST([] AS BIGINT[]), CAST([] AS VARCHAR[])
  UNION ALL
  SELECT q.k, q.seq, q.id, d.reason,
         CASE WHEN d.reason IS NULL THEN list_append(w.ids, q.id) ELSE w.ids END,
         CASE WHEN d.reason IS NULL THEN list_append(w.keys, q.sku) ELSE w.keys END
  FROM walk w JOIN req q ON q.k = w.k + 1,
       LATERAL (SELECT COALESCE(q.pre0,
         CASE WHEN list_contains(w.ids, q.id) THEN 'DUPLICATE_IN_BATCH'
              WHEN q.owned OR list_contains(w.keys, q.sku) THEN 'DUPLICATE_KEY' END) AS reason) d
)
SELECT seq, id AS product_id, reason IS NULL AS accepted, reason
FROM walk WHERE k > 0
