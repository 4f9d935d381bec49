-- Every product with units and revenue of local November 2025, zeros when unsold.
WITH sold AS (
  SELECT i.product_id, SUM(i.qty) AS q, SUM(i.subtotal) AS r
  FROM pos_sale_items i JOIN pos_sales s ON s.id = i.sale_id
  WHERE s.created_at + INTERVAL 7 HOUR >= TIMESTAMP '2025-11-01'
    AND s.created_at + INTERVAL 7 HOUR < TIMESTAMP '2025-12-01'
  GROUP BY i.product_id
)
SELECT p.id AS product_id, CAST(COALESCE(sold.q, 0) AS BIGINT) AS total_qty,
       CAST(COALESCE(sold.r, 0) AS BIGINT) AS total_revenue
FROM pos_products p LEFT JOIN sold ON sold.product_id = p.id
