-- Sales per report period for the clock 2025-11-20 12:00 local.
WITH s AS (SELECT id, created_at + INTERVAL 7 HOUR AS lt FROM pos_sales)
SELECT 'daily' AS mode, id AS sale_id FROM s WHERE CAST(lt AS DATE) = DATE '2025-11-20'
UNION ALL SELECT 'weekly', id FROM s WHERE lt >= TIMESTAMP '2025-11-14'
UNION ALL SELECT 'monthly', id FROM s WHERE lt >= TIMESTAMP '2025-11-01' AND lt < TIMESTAMP '2025-12-01'
UNION ALL SELECT 'yearly', id FROM s WHERE lt >= TIMESTAMP '2025-01-01' AND lt < TIMESTAMP '2026-01-01'
