-- Settings after applying the requests: the last request with both values non-blank sets both keys.
WITH r AS (SELECT DISTINCT ON (seq) * FROM config_requests ORDER BY seq),
c AS (SELECT seq, regexp_replace(app_name, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS n,
             regexp_replace(app_description, '^[\t\n\x0B\f\r\p{Z}\x{FEFF}]+|[\t\n\x0B\f\r\p{Z}\x{FEFF}]+$', '', 'g') AS d FROM r),
v AS (SELECT * FROM c WHERE n IS NOT NULL AND n <> '' AND d IS NOT NULL AND d <> '' ORDER BY seq DESC LIMIT 1),
kv AS (SELECT 'app_name' AS key, n AS value FROM v UNION ALL SELECT 'app_description', d FROM v)
SELECT key, value FROM pos_config WHERE key NOT IN (SELECT key FROM kv)
UNION ALL SELECT key, value FROM kv
