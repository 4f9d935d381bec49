-- Users, products, and products in and out of stock.
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM pos_users) AS user_count,
       CAST(COUNT(*) AS BIGINT) AS product_count,
       CAST(COUNT(*) FILTER (WHERE stock > 0) AS BIGINT) AS in_stock,
       CAST(COUNT(*) FILTER (WHERE NOT (stock > 0)) AS BIGINT) AS out_of_stock
FROM pos_products
