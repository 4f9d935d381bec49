-- Units, revenue and distinct sales per product per local month.
SELECT i.product_id, strftime(s.created_at + INTERVAL 7 HOUR, '%Y-%m') AS month,
       CAST(SUM(i.qty) AS BIGINT) AS qty, CAST(SUM(i.subtotal) AS BIGINT) AS revenue,
       CAST(COUNT(DISTINCT i.sale_id) AS BIGINT) AS sale_count
FROM pos_sale_items i JOIN pos_sales s ON s.id = i.sale_id
GROUP BY 1, 2
