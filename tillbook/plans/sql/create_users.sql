-- Account create outcomes: name and credential required, the first use of a free name wins.
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op = 'create' ORDER BY seq),
c AS (
  SELECT seq, password, regexp_replace(username, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS u,
         CASE WHEN role = 'admin' THEN 'admin' ELSE 'user' END AS r
  FROM r
), f AS (
  SELECT *, CASE WHEN u IS NULL OR u = '' OR password IS NULL OR password = '' THEN 'MISSING_FIELD' END AS fr FROM c
), w AS (SELECT *, fr IS NULL AND u NOT IN (SELECT username FROM pos_users) AS eligible FROM f),
k AS (SELECT *, CASE WHEN eligible THEN row_number() OVER (PARTITION BY u, eligible ORDER BY seq) END AS rn FROM w),
j AS (SELECT *, COALESCE(fr, CASE WHEN rn = 1 THEN NULL ELSE 'DUPLICATE_KEY' END) AS reason FROM k),
a AS (SELECT seq, (SELECT MAX(id) FROM pos_users) + row_number() OVER (ORDER BY seq) AS uid FROM j WHERE reason IS NULL)
SELECT j.seq, j.reason IS NULL AS accepted, j.reason, CAST(a.uid AS BIGINT) AS user_id,
       CASE WHEN j.reason IS NULL THEN j.u END AS username, CASE WHEN j.reason IS NULL THEN j.r END AS role
FROM j LEFT JOIN a ON a.seq = j.seq
