-- Each product flagged when some sale line names it.
SELECT p.id AS product_id, EXISTS (SELECT 1 FROM pos_sale_items i WHERE i.product_id = p.id) AS ever_sold
FROM pos_products p
