-- Distinct trimmed audit login names resolved to the lowest user id equal after folding ASCII A-Z.
WITH names AS (
  SELECT DISTINCT regexp_replace(username, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS name FROM pos_audit_logs
), n AS (SELECT name FROM names WHERE name IS NOT NULL AND name <> '')
SELECT n.name, MIN(u.id) AS user_id
FROM n LEFT JOIN pos_users u
  ON translate(u.username, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
   = translate(n.name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
GROUP BY n.name
