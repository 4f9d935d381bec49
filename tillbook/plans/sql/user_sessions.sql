-- Each login with what its user did until the next logout or login.
WITH e AS (
  SELECT DISTINCT ON (id) id, user_id, created_at,
         regexp_replace(action, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS action
  FROM pos_audit_logs WHERE user_id > 0
), o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at NULLS FIRST, id) AS n FROM e
), ends AS (
  SELECT l.id, l.user_id, l.created_at, l.n, MIN(x.n) AS stop
  FROM o l LEFT JOIN o x ON x.user_id = l.user_id AND x.n > l.n AND x.action IN ('LOGOUT', 'LOGIN_SUCCESS')
  WHERE l.action = 'LOGIN_SUCCESS' GROUP BY ALL
)
SELECT s.id AS login_id, s.user_id, s.created_at AS started_at,
       MAX(CASE WHEN x.n = s.stop AND x.action = 'LOGOUT' THEN x.created_at END) AS logged_out_at,
       COUNT(CASE WHEN x.n < COALESCE(s.stop, 9223372036854775807) THEN 1 END) AS event_count,
       COUNT(CASE WHEN x.n < COALESCE(s.stop, 9223372036854775807) AND x.action = 'CREATE_SALE' THEN 1 END) AS sale_count
FROM ends s LEFT JOIN o x ON x.user_id = s.user_id AND x.n > s.n AND x.n <= COALESCE(s.stop, 9223372036854775807)
GROUP BY s.id, s.user_id, s.created_at
