-- Daily invoice numbers for every distinct checkout request, continuing each day's serial.
WITH r AS (SELECT DISTINCT ON (seq) seq, created_at FROM sale_requests WHERE op = 'create' ORDER BY seq),
p AS (SELECT seq, strftime(created_at + INTERVAL 7 HOUR, 'INV/%y/%m/%d/') AS prefix FROM r),
b AS (
  SELECT regexp_extract(invoice_no, '^(.*/)', 1) AS prefix,
         arg_max(TRY_CAST(regexp_extract(invoice_no, '([^/]*)$', 1) AS BIGINT), id) AS base
  FROM pos_sales GROUP BY 1
)
SELECT p.seq, p.prefix || lpad(CAST(COALESCE(b.base, 0) + row_number() OVER (PARTITION BY p.prefix ORDER BY p.seq) AS VARCHAR), 5, '0')
       AS invoice_no
FROM p LEFT JOIN b ON b.prefix = p.prefix
