-- Cleaned account create/update requests with their check result.
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op IN ('create', 'update') ORDER BY seq),
c AS (SELECT *, regexp_replace(username, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS u FROM r)
SELECT seq, u AS username, CASE WHEN role = 'admin' THEN 'admin' ELSE 'user' END AS role,
  CASE WHEN u IS NULL OR u = '' OR (op = 'create' AND (password IS NULL OR password = '')) THEN 'MISSING_FIELD' END AS reason
FROM c
