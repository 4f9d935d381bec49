-- Cash, QR and unrecorded-method sales and revenue shares per local month.
WITH a AS (
  SELECT strftime(created_at + INTERVAL 7 HOUR, '%Y-%m') AS month,
         CAST(COUNT(*) FILTER (WHERE payment_method = 'tunai') AS BIGINT) AS cash_count,
         CAST(COUNT(*) FILTER (WHERE payment_method = 'qris') AS BIGINT) AS qris_count,
         CAST(COUNT(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS unknown_count,
         CAST(COALESCE(SUM(total) FILTER (WHERE payment_method = 'tunai'), 0) AS BIGINT) AS cash_revenue,
         CAST(COALESCE(SUM(total) FILTER (WHERE payment_method = 'qris'), 0) AS BIGINT) AS qris_revenue,
         CAST(COALESCE(SUM(total) FILTER (WHERE payment_method IS NULL), 0) AS BIGINT) AS unknown_revenue,
         CAST(COALESCE(SUM(total), 0) AS BIGINT) AS revenue
  FROM pos_sales GROUP BY 1
)
SELECT *, CASE WHEN revenue > 0 THEN CAST(cash_revenue AS DOUBLE) / revenue END AS cash_share,
          CASE WHEN revenue > 0 THEN CAST(qris_revenue AS DOUBLE) / revenue END AS qris_share
FROM a
