-- Every breach of the declared NOT NULL, CHECK, UNIQUE and foreign-key rules.
WITH v AS (
  SELECT 'pos_config' AS t, key AS rid, 'NOT_NULL:key' AS rule FROM pos_config WHERE key IS NULL
  UNION ALL SELECT 'pos_config', key, 'NOT_NULL:value' FROM pos_config WHERE value IS NULL
  UNION ALL SELECT 'pos_config', key, 'UNIQUE:key' FROM pos_config
    WHERE key IN (SELECT key FROM (SELECT DISTINCT * FROM pos_config) GROUP BY key HAVING COUNT(*) > 1)
  UNION ALL SELECT 'pos_users', CAST(id AS VARCHAR), 'NOT_NULL:' || c FROM pos_users,
    (VALUES ('id'), ('username'), ('password'), ('role'), ('created_at')) cs(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'username' AND username IS NULL) OR (c = 'password' AND password IS NULL)
       OR (c = 'role' AND role IS NULL) OR (c = 'created_at' AND created_at IS NULL)
  UNION ALL SELECT 'pos_users', CAST(id AS VARCHAR), 'CHECK:role' FROM pos_users WHERE role NOT IN ('admin', 'user')
  UNION ALL SELECT 'pos_users', CAST(id AS VARCHAR), 'UNIQUE:id' FROM pos_users
    WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM pos_users) GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'pos_users', CAST(id AS VARCHAR), 'UNIQUE:username' FROM pos_users
    WHERE username IN (SELECT username FROM (SELECT DISTINCT * FROM pos_users) GROUP BY username HAVING COUNT(*) > 1)
  UNION ALL SELECT 'pos_products', CAST(id AS VARCHAR), 'NOT_NULL:' || c FROM pos_products,
    (VALUES ('id'), ('sku'), ('name'), ('price'), ('stock'), ('created_at')) cs(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'sku' AND sku IS NULL) OR (c = 'name' AND name IS NULL)
       OR (c = 'price' AND price IS NULL) OR (c = 'stock' AND stock IS NULL) OR (c = 'created_at' AND created_at IS NULL)
  UNION ALL SELECT 'pos_products', CAST(id AS VARCHAR), 'CHECK:price' FROM pos_products WHERE price < 0
  UNION ALL SELECT 'pos_products', CAST(id AS VARCHAR), 'CHECK:stock' FROM pos_products WHERE stock < 0
  UNION ALL SELECT 'pos_products', CAST(id AS VARCHAR), 'UNIQUE:id' FROM pos_products
    WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM pos_products) GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'pos_products', CAST(id AS VARCHAR), 'UNIQUE:sku' FROM pos_products
    WHERE sku IN (SELECT sku FROM (SELECT DISTINCT * FROM pos_products) GROUP BY sku HAVING COUNT(*) > 1)
  UNION ALL SELECT 'pos_sales', CAST(id AS VARCHAR), 'NOT_NULL:' || c FROM pos_sales,
    (VALUES ('id'), ('invoice_no'), ('payment_method'), ('total'), ('payment'), ('change_amount'), ('is_finalized'), ('created_at')) cs(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'invoice_no' AND invoice_no IS NULL)
       OR (c = 'payment_method' AND payment_method IS NULL) OR (c = 'total' AND total IS NULL)
       OR (c = 'payment' AND payment IS NULL) OR (c = 'change_amount' AND change_amount IS NULL)
       OR (c = 'is_finalized' AND is_finalized IS NULL) OR (c = 'created_at' AND created_at IS NULL)
  UNION ALL SELECT 'pos_sales', CAST(id AS VARCHAR), 'CHECK:payment_method' FROM pos_sales WHERE payment_method NOT IN ('tunai', 'qris')
  UNION ALL SELECT 'pos_sales', CAST(id AS VARCHAR), 'CHECK:total' FROM pos_sales WHERE total < 0
  UNION ALL SELECT 'pos_sales', CAST(id AS VARCHAR), 'CHECK:payment' FROM pos_sales WHERE payment < 0
  UNION ALL SELECT 'pos_sales', CAST(id AS VARCHAR), 'CHECK:change_amount' FROM pos_sales WHERE change_amount < 0
  UNION ALL SELECT 'pos_sales', CAST(id AS VARCHAR), 'UNIQUE:id' FROM pos_sales
    WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM pos_sales) GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'pos_sales', CAST(id AS VARCHAR), 'UNIQUE:invoice_no' FROM pos_sales
    WHERE invoice_no IN (SELECT invoice_no FROM (SELECT DISTINCT * FROM pos_sales) GROUP BY invoice_no HAVING COUNT(*) > 1)
  UNION ALL SELECT 'pos_sales', CAST(id AS VARCHAR), 'FK:user_id' FROM pos_sales
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM pos_users WHERE id IS NOT NULL)
  UNION ALL SELECT 'pos_sale_items', CAST(id AS VARCHAR), 'NOT_NULL:' || c FROM pos_sale_items,
    (VALUES ('id'), ('sale_id'), ('product_id'), ('name'), ('price'), ('qty'), ('subtotal')) cs(c)
    WHERE (c = 'id' AND id IS NULL) OR (c = 'sale_id' AND sale_id IS NULL) OR (c = 'product_id' AND product_id IS NULL)
       OR (c = 'name' AND name IS NULL) OR (c = 'price' AND price IS NULL) OR (c = 'qty' AND qty IS NULL)
       OR (c = 'subtotal' AND subtotal IS NULL)
  UNION ALL SELECT 'pos_sale_items', CAST(id AS VARCHAR), 'CHECK:price' FROM pos_sale_items WHERE price < 0
  UNION ALL SELECT 'pos_sale_items', CAST(id AS VARCHAR), 'CHECK:qty' FROM pos_sale_items WHERE qty <= 0
  UNION ALL SELECT 'pos_sale_items', CAST(id AS VARCHAR), 'CHECK:subtotal' FROM pos_sale_items WHERE subtotal < 0
  UNION ALL SELECT 'pos_sale_items', CAST(id AS VARCHAR), 'UNIQUE:id' FROM pos_sale_items
    WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM pos_sale_items) GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'pos_sale_items', CAST(id AS VARCHAR), 'FK:sale_id' FROM pos_sale_items
    WHERE sale_id IS NOT NULL AND sale_id NOT IN (SELECT id FROM pos_sales WHERE id IS NOT NULL)
  UNION ALL SELECT 'pos_sale_items', CAST(id AS VARCHAR), 'FK:product_id' FROM pos_sale_items
    WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM pos_products WHERE id IS NOT NULL)
  UNION ALL SELECT 'pos_audit_logs', CAST(id AS VARCHAR), 'NOT_NULL:' || c FROM pos_audit_logs,
    (VALUES ('username'), ('role'), ('action'), ('entity'), ('created_at')) cs(c)
    WHERE (c = 'username' AND username IS NULL) OR (c = 'role' AND role IS NULL) OR (c = 'action' AND action IS NULL)
       OR (c = 'entity' AND entity IS NULL) OR (c = 'created_at' AND created_at IS NULL)
  UNION ALL SELECT 'pos_audit_logs', CAST(id AS VARCHAR), 'UNIQUE:id' FROM pos_audit_logs
    WHERE id IN (SELECT id FROM (SELECT DISTINCT * FROM pos_audit_logs) GROUP BY id HAVING COUNT(*) > 1)
  UNION ALL SELECT 'pos_audit_logs', CAST(id AS VARCHAR), 'FK:user_id' FROM pos_audit_logs
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM pos_users WHERE id IS NOT NULL)
)
SELECT DISTINCT t AS table_name, rid AS row_id, rule FROM v
