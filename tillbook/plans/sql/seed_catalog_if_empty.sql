-- The catalog, which is not empty, so no seed rows are added.
SELECT id, sku, name, price, stock, created_at FROM pos_products
