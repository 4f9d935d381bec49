-- Account update outcomes.
WITH RECURSIVE r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op = 'update' ORDER BY seq),
c AS (SELECT seq, id, password, regexp_replace(username, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS u FROM r),
f AS (
  SELECT c.*,
    CASE WHEN id IS NULL OR id <= 0 THEN 'INVALID_ID' WHEN u IS NULL OR u = '' THEN 'MISSING_FIELD'
         WHEN id NOT IN (SELECT id FROM pos_users) THEN 'NOT_FOUND' END AS pre0
  FROM c
), req AS (
  SELECT f.*, EXISTS (SELECT 1 FROM pos_users x WHERE x.username = f.u AND x.id <> f.id) AS owned,
         row_number() OVER (ORDER BY seq) AS k
  FROM f
), walk(k, seq, id, password, reason, ids, keys) AS (
  SELECT CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS VARCHAR),
         CAST([] AS BIGINT[]), CAST([] AS VARCHAR[])
  UNION ALL
  SELECT q.k, q.seq, q.id, q.password, d.reason,
         CASE WHEN d.reason IS NULL THEN list_append(w.ids, q.id) ELSE w.ids END,
         CASE WHEN d.reason IS NULL THEN list_append(w.keys, q.u) ELSE w.keys END
  FROM walk w JOIN req q ON q.k = w.k + 1,
       LATERAL (SELECT COALESCE(q.pre0,
         CASE WHEN list_contains(w.ids, q.id) THEN 'DUPLICATE_IN_BATCH'
              WHEN q.owned OR list_contains(w.keys, q.u) THEN 'DUPLICATE_KEY' END) AS reason) d
)
SELECT seq, id AS user_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN password IS NOT NULL AND password <> '' END AS password_changed
FROM walk WHERE k > 0
