-- Finalize outcomes: invalid ids, unknown sales, else accepted.
WITH r AS (SELECT DISTINCT ON (seq) * FROM sale_requests WHERE op = 'finalize' ORDER BY seq)
SELECT seq, sale_id,
  NOT (sale_id IS NULL OR sale_id <= 0 OR sale_id NOT IN (SELECT id FROM pos_sales)) AS accepted,
  CASE WHEN sale_id IS NULL OR sale_id <= 0 THEN 'INVALID_ID'
       WHEN sale_id NOT IN (SELECT id FROM pos_sales) THEN 'NOT_FOUND' END AS reason
FROM r
