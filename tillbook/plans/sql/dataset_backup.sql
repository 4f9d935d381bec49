-- Rows per ledger table, exact copies included.
SELECT 'pos_config' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM pos_config
UNION ALL SELECT 'pos_users', COUNT(*) FROM pos_users
UNION ALL SELECT 'pos_products', COUNT(*) FROM pos_products
UNION ALL SELECT 'pos_sales', COUNT(*) FROM pos_sales
UNION ALL SELECT 'pos_sale_items', COUNT(*) FROM pos_sale_items
UNION ALL SELECT 'pos_audit_logs', COUNT(*) FROM pos_audit_logs
