-- End-of-day figures per local date.
WITH u AS (SELECT sale_id, SUM(qty) AS units FROM pos_sale_items GROUP BY sale_id)
SELECT CAST(s.created_at + INTERVAL 7 HOUR AS DATE) AS local_date,
       CAST(COUNT(*) AS BIGINT) AS sale_count,
       CAST(COALESCE(SUM(total), 0) AS BIGINT) AS revenue,
       CAST(COALESCE(SUM(total) FILTER (WHERE payment_method = 'tunai'), 0) AS BIGINT) AS cash_revenue,
       CAST(COALESCE(SUM(total) FILTER (WHERE payment_method = 'qris'), 0) AS BIGINT) AS qris_revenue,
       CAST(COALESCE(SUM(total) FILTER (WHERE payment_method IS NULL), 0) AS BIGINT) AS unknown_method_revenue,
       CAST(COALESCE(SUM(payment), 0) AS BIGINT) AS payment,
       CAST(COALESCE(SUM(change_amount), 0) AS BIGINT) AS change,
       CAST(COALESCE(SUM(u.units), 0) AS BIGINT) AS units,
       CAST(COUNT(*) FILTER (WHERE NOT COALESCE(is_finalized, false)) AS BIGINT) AS draft_count
FROM pos_sales s LEFT JOIN u ON u.sale_id = s.id
GROUP BY 1
