-- Products sold in local 2025-10-22..2025-11-20 whose stock covers fewer than 7 days at that pace.
WITH recent AS (
  SELECT id FROM pos_sales
  WHERE created_at + INTERVAL 7 HOUR >= TIMESTAMP '2025-10-22' AND created_at + INTERVAL 7 HOUR < TIMESTAMP '2025-11-21'
), sold AS (
  SELECT product_id, SUM(qty) AS units FROM pos_sale_items WHERE sale_id IN (SELECT id FROM recent) GROUP BY 1
), c AS (
  SELECT p.id AS product_id, p.sku, p.name, p.stock, CAST(sold.units AS BIGINT) AS units_sold,
         CAST(sold.units AS DOUBLE) / 30 AS daily_units
  FROM pos_products p JOIN sold ON sold.product_id = p.id
)
SELECT *, CAST(stock AS DOUBLE) / daily_units AS days_of_cover FROM c WHERE CAST(stock AS DOUBLE) / daily_units < 7
