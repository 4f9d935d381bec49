-- Units on lines of the sales of local 2025-11-20, the week from 2025-11-14 and November 2025.
WITH l AS (
  SELECT i.qty, s.created_at + INTERVAL 7 HOUR AS lt
  FROM pos_sale_items i JOIN pos_sales s ON s.id = i.sale_id
)
SELECT CAST(COALESCE(SUM(qty) FILTER (WHERE CAST(lt AS DATE) = DATE '2025-11-20'), 0) AS BIGINT) AS daily,
       CAST(COALESCE(SUM(qty) FILTER (WHERE lt >= TIMESTAMP '2025-11-14'), 0) AS BIGINT) AS weekly,
       CAST(COALESCE(SUM(qty) FILTER (WHERE lt >= TIMESTAMP '2025-11-01' AND lt < TIMESTAMP '2025-12-01'), 0) AS BIGINT) AS monthly
FROM l
