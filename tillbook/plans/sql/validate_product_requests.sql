-- Cleaned product create/update requests with their first failing check.
WITH r AS (SELECT DISTINCT ON (seq) * FROM catalog_requests WHERE op IN ('create', 'update') ORDER BY seq),
c AS (
  SELECT seq, regexp_replace(sku, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS sku,
         regexp_replace(name, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS name,
         CASE WHEN COALESCE(price, 0) >= 0 AND COALESCE(price, 0) = floor(COALESCE(price, 0)) AND COALESCE(price, 0) < 9.2e18
              THEN CAST(COALESCE(price, 0) AS BIGINT) END AS price,
         CASE WHEN COALESCE(stock, 0) >= 0 AND COALESCE(stock, 0) = floor(COALESCE(stock, 0)) AND COALESCE(stock, 0) < 9.2e18
              THEN CAST(COALESCE(stock, 0) AS BIGINT) END AS stock
  FROM r
)
SELECT seq, sku, name, price, stock,
  CASE WHEN sku IS NULL OR sku = '' OR name IS NULL OR name = '' THEN 'MISSING_FIELD'
       WHEN price IS NULL THEN 'INVALID_PRICE'
       WHEN stock IS NULL THEN 'INVALID_STOCK' END AS reason
FROM c
