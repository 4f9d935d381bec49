-- Lines whose stored name or price differs from the product's current values.
SELECT i.id AS line_id, i.product_id, i.name AS line_name, p.name AS current_name,
       i.price AS line_price, p.price AS current_price, p.price - i.price AS price_delta,
       i.name IS DISTINCT FROM p.name AS name_changed
FROM pos_sale_items i JOIN pos_products p ON p.id = i.product_id
WHERE i.name IS DISTINCT FROM p.name OR i.price IS DISTINCT FROM p.price
