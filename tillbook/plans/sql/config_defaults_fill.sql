-- Settings plus the default keys that are missing.
SELECT key, value FROM pos_config
UNION ALL
SELECT k, v FROM (VALUES ('app_name', 'Toko Default'), ('app_description', 'Kasir toko')) d(k, v)
WHERE k NOT IN (SELECT key FROM pos_config)
