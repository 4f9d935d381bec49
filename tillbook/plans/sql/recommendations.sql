-- Four in-stock products that sold best in local November 2025; unsold ones qualify.
WITH sold AS (
  SELECT i.product_id, SUM(i.qty) AS q, SUM(i.subtotal) AS r
  FROM pos_sale_items i JOIN pos_sales s ON s.id = i.sale_id
  WHERE s.created_at + INTERVAL 7 HOUR >= TIMESTAMP '2025-11-01'
    AND s.created_at + INTERVAL 7 HOUR < TIMESTAMP '2025-12-01'
  GROUP BY i.product_id
), c AS (
  SELECT p.id, p.sku, p.name, p.price, p.stock,
         CAST(COALESCE(sold.q, 0) AS BIGINT) AS total_qty,
         CAST(COALESCE(sold.r, 0) AS BIGINT) AS total_revenue
  FROM pos_products p LEFT JOIN sold ON sold.product_id = p.id
  WHERE p.stock > 0
)
SELECT CAST(row_number() OVER (ORDER BY total_qty DESC, total_revenue DESC, stock DESC, name, id) AS INTEGER) AS rank,
       id, sku, name, price, stock, total_qty, total_revenue
FROM c
QUALIFY rank <= 4
