-- Count and money totals over all sales.
SELECT CAST(COUNT(*) AS BIGINT) AS transaction_count,
       CAST(COALESCE(SUM(total), 0) AS BIGINT) AS total_sales,
       CAST(COALESCE(SUM(payment), 0) AS BIGINT) AS total_payment,
       CAST(COALESCE(SUM(change_amount), 0) AS BIGINT) AS total_change,
       CAST(COALESCE(SUM(total) FILTER (WHERE payment_method = 'tunai'), 0) AS BIGINT) AS cash_total,
       CAST(COALESCE(SUM(total) FILTER (WHERE payment_method = 'qris'), 0) AS BIGINT) AS qris_total
FROM pos_sales
