-- Revenue of local 2025-11-20 in 24 zero-filled hours.
WITH h AS (SELECT CAST(range AS INTEGER) AS position FROM range(24)),
s AS (
  SELECT CAST(hour(created_at + INTERVAL 7 HOUR) AS INTEGER) AS position, SUM(total) AS revenue
  FROM pos_sales WHERE CAST(created_at + INTERVAL 7 HOUR AS DATE) = DATE '2025-11-20'
  GROUP BY 1
)
SELECT h.position, lpad(CAST(h.position AS VARCHAR), 2, '0') || ':00' AS label,
       CAST(COALESCE(s.revenue, 0) AS BIGINT) AS revenue
FROM h LEFT JOIN s USING (position)
