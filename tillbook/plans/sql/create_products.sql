-- Product create outcomes: field checks, then the first use of a SKU not in the catalog wins.
WITH r AS (SELECT DISTINCT ON (seq) * FROM catalog_requests WHERE op = 'create' ORDER BY seq),
c AS (
  SELECT seq, regexp_replace(sku, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS sku,
         regexp_replace(name, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS name,
         CASE WHEN COALESCE(price, 0) >= 0 AND COALESCE(price, 0) = floor(COALESCE(price, 0)) AND COALESCE(price, 0) < 9.2e18
              THEN CAST(COALESCE(price, 0) AS BIGINT) END AS price,
         CASE WHEN COALESCE(stock, 0) >= 0 AND COALESCE(stock, 0) = floor(COALESCE(stock, 0)) AND COALESCE(stock, 0) < 9.2e18
              THEN CAST(COALESCE(stock, 0) AS BIGINT) END AS stock
  FROM r
), f AS (
  SELECT *, CASE WHEN sku IS NULL OR sku = '' OR name IS NULL OR name = '' THEN 'MISSING_FIELD'
                 WHEN price IS NULL THEN 'INVALID_PRICE' WHEN stock IS NULL THEN 'INVALID_STOCK' END AS fr
  FROM c
), w AS (
  SELECT *, fr IS NULL AND sku NOT IN (SELECT sku FROM pos_products) AS eligible FROM f
), k AS (
  SELECT *, CASE WHEN eligible THEN row_number() OVER (PARTITION BY sku, eligible ORDER BY seq) END AS rn FROM w
), j AS (
  SELECT *, COALESCE(fr, CASE WHEN rn = 1 THEN NULL ELSE 'DUPLICATE_KEY' END) AS reason FROM k
), a AS (
  SELECT seq, (SELECT MAX(id) FROM pos_products) + row_number() OVER (ORDER BY seq) AS pid FROM j WHERE reason IS NULL
)
SELECT j.seq, j.reason IS NULL AS accepted, j.reason, CAST(a.pid AS BIGINT) AS product_id,
       CASE WHEN j.reason IS NULL THEN j.sku END AS sku, CASE WHEN j.reason IS NULL THEN j.name END AS name,
       CASE WHEN j.reason IS NULL THEN j.price END AS price, CASE WHEN j.reason IS NULL THEN j.stock END AS stock
FROM j LEFT JOIN a ON a.seq = j.seq
