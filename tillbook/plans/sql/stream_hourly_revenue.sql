-- Sale counts and revenue per local hour over all (distinct) sales.
WITH d AS (SELECT DISTINCT id, total, created_at FROM pos_sales)
SELECT date_trunc('hour', created_at + INTERVAL 7 HOUR) AS window_start,
       CAST(COUNT(*) AS BIGINT) AS sale_count, CAST(SUM(total) AS BIGINT) AS revenue
FROM d GROUP BY 1
