-- Products by their place in the order of the year's revenue.
WITH r AS (
  SELECT p.id AS product_id, CAST(COALESCE(SUM(x.subtotal), 0) AS BIGINT) AS revenue
  FROM pos_products p LEFT JOIN (
    SELECT i.product_id, i.subtotal FROM pos_sale_items i JOIN pos_sales s ON s.id = i.sale_id
    WHERE year(s.created_at + INTERVAL 7 HOUR) = 2025) x ON x.product_id = p.id
  GROUP BY p.id
), c AS (
  SELECT *, SUM(revenue) OVER (ORDER BY revenue DESC, product_id ROWS UNBOUNDED PRECEDING) AS so_far, SUM(revenue) OVER () AS every FROM r
)
SELECT product_id, revenue, CASE WHEN every <> 0 THEN so_far / every END AS cumulative_share,
       CASE WHEN revenue = 0 THEN 'C' WHEN (so_far - revenue) * 100 < every * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < every * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
