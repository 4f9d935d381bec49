-- Accounts whose stored credential lacks the hashed prefix.
SELECT id, username FROM pos_users
WHERE password IS NULL OR NOT regexp_matches(password, '^\$2[aby]\$[0-9]{2}\$')
