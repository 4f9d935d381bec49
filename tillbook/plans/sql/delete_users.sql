-- Account delete outcomes.
WITH r AS (SELECT DISTINCT ON (seq) * FROM account_requests WHERE op = 'delete' ORDER BY seq),
f AS (
  SELECT r.*, id IN (SELECT id FROM pos_users) AS found,
         id IN (SELECT user_id FROM pos_sales WHERE user_id IS NOT NULL
                UNION SELECT user_id FROM pos_audit_logs WHERE user_id IS NOT NULL) AS used
  FROM r
), k AS (
  SELECT f.*, COALESCE(id > 0 AND NOT COALESCE(id = actor_id, false) AND id <> 1 AND found, false) AS eligible FROM f
), n AS (SELECT k.*, CASE WHEN eligible THEN row_number() OVER (PARTITION BY id, eligible ORDER BY seq) END AS rn FROM k),
j AS (
  SELECT seq, id, CASE WHEN id IS NULL OR id <= 0 THEN 'INVALID_ID' WHEN id = actor_id THEN 'SELF_DELETE'
                       WHEN id = 1 THEN 'PROTECTED_USER' WHEN NOT found THEN 'NOT_FOUND'
                       WHEN rn > 1 AND NOT used THEN 'NOT_FOUND' WHEN used THEN 'IN_USE' END AS reason
  FROM n
)
SELECT seq, id AS user_id, reason IS NULL AS accepted, reason FROM j
