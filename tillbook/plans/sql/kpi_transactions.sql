-- Sale counts of local 2025-11-20, the week from 2025-11-14 (open-ended) and November 2025.
WITH s AS (SELECT created_at + INTERVAL 7 HOUR AS lt FROM pos_sales)
SELECT CAST(COUNT(*) FILTER (WHERE CAST(lt AS DATE) = DATE '2025-11-20') AS BIGINT) AS daily,
       CAST(COUNT(*) FILTER (WHERE lt >= TIMESTAMP '2025-11-14') AS BIGINT) AS weekly,
       CAST(COUNT(*) FILTER (WHERE lt >= TIMESTAMP '2025-11-01' AND lt < TIMESTAMP '2025-12-01') AS BIGINT) AS monthly
FROM s
