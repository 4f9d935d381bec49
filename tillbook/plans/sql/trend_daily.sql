-- Revenue of local 2025-11-14 to 2025-11-20, zero-filled.
WITH d AS (SELECT CAST(range AS INTEGER) AS position, DATE '2025-11-14' + CAST(range AS INTEGER) AS day FROM range(7)),
s AS (
  SELECT CAST(created_at + INTERVAL 7 HOUR AS DATE) AS day, SUM(total) AS revenue
  FROM pos_sales GROUP BY 1
)
SELECT d.position, strftime(d.day, '%d/%m') AS label, CAST(COALESCE(s.revenue, 0) AS BIGINT) AS revenue
FROM d LEFT JOIN s USING (day)
