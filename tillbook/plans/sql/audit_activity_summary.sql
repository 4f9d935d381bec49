-- Normalized audit events per local day, action and entity.
WITH d AS (SELECT DISTINCT * FROM pos_audit_logs),
t AS (
  SELECT *, regexp_replace(action, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS a,
         regexp_replace(entity, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS e
  FROM d
), n AS (
  SELECT CAST(created_at + INTERVAL 7 HOUR AS DATE) AS local_date,
         CASE WHEN action IS NULL OR action = '' THEN 'UNKNOWN' ELSE a END AS action,
         CASE WHEN e IS NULL OR e = '' THEN 'system' ELSE e END AS entity,
         CASE WHEN user_id > 0 THEN user_id END AS user_id
  FROM t WHERE action IS NULL OR action = '' OR a <> ''
)
SELECT local_date, action, entity, CAST(COUNT(*) AS BIGINT) AS event_count,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS actor_count
FROM n GROUP BY 1, 2, 3
