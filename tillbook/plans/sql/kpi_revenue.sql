-- Revenue (sum of total) of local 2025-11-20, the week from 2025-11-14 and November 2025.
WITH s AS (SELECT total, created_at + INTERVAL 7 HOUR AS lt FROM pos_sales)
SELECT CAST(COALESCE(SUM(total) FILTER (WHERE CAST(lt AS DATE) = DATE '2025-11-20'), 0) AS BIGINT) AS daily,
       CAST(COALESCE(SUM(total) FILTER (WHERE lt >= TIMESTAMP '2025-11-14'), 0) AS BIGINT) AS weekly,
       CAST(COALESCE(SUM(total) FILTER (WHERE lt >= TIMESTAMP '2025-11-01' AND lt < TIMESTAMP '2025-12-01'), 0) AS BIGINT) AS monthly
FROM s
