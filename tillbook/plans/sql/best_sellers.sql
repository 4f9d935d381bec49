-- Top ten products of local November 2025 by units sold, keyed by product and sold-as name.
WITH agg AS (
  SELECT i.product_id, i.name, CAST(SUM(i.qty) AS BIGINT) AS qty,
         CAST(SUM(i.subtotal) AS BIGINT) AS revenue
  FROM pos_sale_items i JOIN pos_sales s ON s.id = i.sale_id
  WHERE s.created_at + INTERVAL 7 HOUR >= TIMESTAMP '2025-11-01'
    AND s.created_at + INTERVAL 7 HOUR < TIMESTAMP '2025-12-01'
  GROUP BY i.product_id, i.name
)
SELECT CAST(row_number() OVER (ORDER BY qty DESC, revenue DESC, name, product_id) AS INTEGER) AS rank,
       product_id, name, qty, revenue
FROM agg
QUALIFY rank <= 10
