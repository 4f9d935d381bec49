-- Rows per restored table; settings gain the missing default keys.
SELECT 'pos_config' AS table_name,
       CAST((SELECT COUNT(*) FROM pos_config)
            + (SELECT COUNT(*) FROM (VALUES ('app_name'), ('app_description')) d(k)
               WHERE k NOT IN (SELECT key FROM pos_config)) AS BIGINT) AS row_count
UNION ALL SELECT 'pos_users', COUNT(*) FROM pos_users
UNION ALL SELECT 'pos_products', COUNT(*) FROM pos_products
UNION ALL SELECT 'pos_sales', COUNT(*) FROM pos_sales
UNION ALL SELECT 'pos_sale_items', COUNT(*) FROM pos_sale_items
UNION ALL SELECT 'pos_audit_logs', COUNT(*) FROM pos_audit_logs
