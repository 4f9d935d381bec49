-- Consecutive ids after the users' highest id for distinct account create requests.
WITH r AS (SELECT DISTINCT seq FROM account_requests WHERE op = 'create')
SELECT seq, CAST((SELECT MAX(id) FROM pos_users) + row_number() OVER (ORDER BY seq) AS BIGINT) AS id FROM r
