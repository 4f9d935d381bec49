-- Failed logins per local day and attempted username.
WITH d AS (SELECT DISTINCT * FROM pos_audit_logs),
f AS (
  SELECT created_at, regexp_replace(username, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS u
  FROM d WHERE regexp_replace(action, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') = 'LOGIN_FAILED'
)
SELECT CAST(created_at + INTERVAL 7 HOUR AS DATE) AS local_date,
       CASE WHEN u IS NULL OR u = '' THEN 'system' ELSE u END AS username,
       CAST(COUNT(*) AS BIGINT) AS attempts, MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM f GROUP BY 1, 2
