-- Normalized DELETE_SALE events on sales whose sale id is still in the sales table.
WITH d AS (SELECT DISTINCT * FROM pos_audit_logs),
t AS (
  SELECT *, regexp_replace(action, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS a,
         regexp_replace(entity, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS e,
         regexp_replace(username, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS u
  FROM d
), n AS (
  SELECT id, TRY_CAST(regexp_replace(entity_id, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS BIGINT) AS sale_id,
         created_at, CASE WHEN u IS NULL OR u = '' THEN 'system' ELSE u END AS username
  FROM t
  WHERE action IS NOT NULL AND action <> '' AND a = 'DELETE_SALE' AND e = 'sales'
)
SELECT n.id AS event_id, n.sale_id, s.invoice_no, n.created_at AS deleted_at, n.username
FROM n JOIN pos_sales s ON s.id = n.sale_id
