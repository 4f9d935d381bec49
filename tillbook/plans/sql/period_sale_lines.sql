-- Lines of the sales of local November 2025, with the sale's time.
SELECT i.id AS line_id, i.sale_id, i.product_id, i.name, i.price, i.qty, i.subtotal, s.created_at
FROM pos_sale_items i JOIN pos_sales s ON s.id = i.sale_id
WHERE s.created_at + INTERVAL 7 HOUR >= TIMESTAMP '2025-11-01'
  AND s.created_at + INTERVAL 7 HOUR < TIMESTAMP '2025-12-01'
