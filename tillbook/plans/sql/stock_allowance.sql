-- Per (cart, product): current stock plus what the cart's editing sale holds.
WITH pairs AS (SELECT DISTINCT cart_id, product_id FROM cart_events),
ed AS (SELECT cart_id, MIN(editing_sale_id) AS sale_id FROM cart_events GROUP BY cart_id),
held AS (SELECT sale_id, product_id, SUM(qty) AS q FROM pos_sale_items GROUP BY 1, 2)
SELECT pairs.cart_id, pairs.product_id,
       CAST(COALESCE(p.stock, 0) + COALESCE(held.q, 0) AS BIGINT) AS allowance
FROM pairs LEFT JOIN ed ON ed.cart_id = pairs.cart_id
LEFT JOIN pos_products p ON p.id = pairs.product_id
LEFT JOIN held ON held.sale_id = ed.sale_id AND held.product_id = pairs.product_id
