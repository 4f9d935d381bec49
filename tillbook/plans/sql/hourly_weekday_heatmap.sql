-- Sales and revenue by local ISO weekday and hour.
SELECT CAST(isodow(created_at + INTERVAL 7 HOUR) AS INTEGER) AS weekday,
       CAST(hour(created_at + INTERVAL 7 HOUR) AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS sale_count, CAST(COALESCE(SUM(total), 0) AS BIGINT) AS revenue
FROM pos_sales GROUP BY 1, 2
