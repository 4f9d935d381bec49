-- Lines of the sales reopened for editing, at current names and prices where the product exists.
SELECT i.sale_id, i.id AS line_id, i.product_id, COALESCE(p.name, i.name) AS name,
       COALESCE(p.price, i.price) AS price, i.qty
FROM pos_sale_items i LEFT JOIN pos_products p ON p.id = i.product_id
WHERE i.sale_id IN (SELECT editing_sale_id FROM cart_events WHERE editing_sale_id IS NOT NULL)
  AND i.sale_id IN (SELECT id FROM pos_sales)
