-- Sales, revenue and units per cashier per local month.
WITH u AS (SELECT sale_id, SUM(qty) AS units FROM pos_sale_items GROUP BY sale_id),
a AS (
  SELECT s.user_id, strftime(s.created_at + INTERVAL 7 HOUR, '%Y-%m') AS month,
         CAST(COUNT(*) AS BIGINT) AS sale_count, CAST(COALESCE(SUM(s.total), 0) AS BIGINT) AS revenue,
         CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS units
  FROM pos_sales s LEFT JOIN u ON u.sale_id = s.id
  GROUP BY 1, 2
)
SELECT a.user_id, a.month, COALESCE(us.username, '-') AS cashier_name, a.sale_count, a.revenue, a.units,
       CAST(a.revenue AS DOUBLE) / a.sale_count AS avg_ticket
FROM a LEFT JOIN pos_users us ON us.id = a.user_id
