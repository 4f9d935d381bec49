-- Accounts in id order without credentials.
SELECT CAST(row_number() OVER (ORDER BY id) AS BIGINT) AS position, id, username, role, created_at
FROM pos_users
