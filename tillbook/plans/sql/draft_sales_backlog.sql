-- Drafts per cashier created at or before 2025-11-20 05:00:00 UTC.
WITH d AS (
  SELECT user_id, CAST(COUNT(*) AS BIGINT) AS draft_count, CAST(COALESCE(SUM(total), 0) AS BIGINT) AS draft_total,
         MIN(created_at) AS oldest_at
  FROM pos_sales WHERE is_finalized = false AND created_at <= TIMESTAMP '2025-11-20 05:00:00'
  GROUP BY user_id
)
SELECT d.user_id, COALESCE(u.username, '-') AS cashier_name, d.draft_count, d.draft_total, d.oldest_at
FROM d LEFT JOIN pos_users u ON u.id = d.user_id
