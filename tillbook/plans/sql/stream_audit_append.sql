-- The audit table appended by the stream: the same rows as the batch normalization.
WITH d AS (SELECT DISTINCT * FROM pos_audit_logs),
t AS (
  SELECT *, regexp_replace(username, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS u,
         regexp_replace(role, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS r,
         regexp_replace(action, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS a,
         regexp_replace(entity, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS e
  FROM d
)
SELECT id, CASE WHEN user_id > 0 THEN user_id END AS user_id,
       CASE WHEN u IS NULL OR u = '' THEN 'system' ELSE u END AS username,
       CASE WHEN r IS NULL OR r = '' THEN 'system' ELSE r END AS role,
       CASE WHEN action IS NULL OR action = '' THEN 'UNKNOWN' ELSE a END AS action,
       CASE WHEN e IS NULL OR e = '' THEN 'system' ELSE e END AS entity,
       entity_id, details, created_at
FROM t
WHERE action IS NULL OR action = '' OR a <> ''
