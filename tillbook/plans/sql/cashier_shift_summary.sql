-- First and last sale, sales, revenue and open drafts per cashier and local day.
WITH a AS (
  SELECT user_id, CAST(created_at + INTERVAL 7 HOUR AS DATE) AS local_date,
         MIN(created_at) AS first_sale_at, MAX(created_at) AS last_sale_at,
         CAST(COUNT(*) AS BIGINT) AS sale_count, CAST(COALESCE(SUM(total), 0) AS BIGINT) AS revenue,
         CAST(COUNT(*) FILTER (WHERE is_finalized = false) AS BIGINT) AS open_drafts
  FROM pos_sales GROUP BY 1, 2
)
SELECT a.user_id, a.local_date, COALESCE(u.username, '-') AS cashier_name, a.first_sale_at, a.last_sale_at,
       a.sale_count, a.revenue, a.open_drafts
FROM a LEFT JOIN pos_users u ON u.id = a.user_id
