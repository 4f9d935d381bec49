-- The shop configuration row, with defaults for missing or empty values.
WITH v AS (
  SELECT MAX(value) FILTER (WHERE key = 'app_name') AS n,
         MAX(value) FILTER (WHERE key = 'app_description') AS d
  FROM pos_config
)
SELECT CASE WHEN n IS NULL OR n = '' THEN 'Toko Default' ELSE n END AS app_name,
       CASE WHEN d IS NULL OR d = '' THEN 'Kasir toko' ELSE d END AS app_description
FROM v
