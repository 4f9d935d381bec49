-- Revenue of local months 2025-06 to 2025-11, zero-filled.
WITH m AS (SELECT CAST(range AS INTEGER) AS position, strftime(DATE '2025-06-01' + INTERVAL (range) MONTH, '%Y-%m') AS label FROM range(6)),
s AS (
  SELECT strftime(created_at + INTERVAL 7 HOUR, '%Y-%m') AS label, SUM(total) AS revenue
  FROM pos_sales GROUP BY 1
)
SELECT m.position, m.label, CAST(COALESCE(s.revenue, 0) AS BIGINT) AS revenue
FROM m LEFT JOIN s USING (label)
