-- Each amendment request with the stored sale and its lines, or the reason it stays closed.
WITH r AS (SELECT DISTINCT ON (seq) * FROM sale_requests WHERE op = 'update' ORDER BY seq),
l AS (
  SELECT sale_id, list({'product_id': product_id, 'name': name, 'price': price, 'qty': qty, 'subtotal': subtotal} ORDER BY id) AS items
  FROM pos_sale_items GROUP BY 1
), a AS (
  SELECT r.seq, r.sale_id, s.invoice_no, COALESCE(u.username, '-') AS cashier_name, s.payment_method, s.total, s.payment,
         COALESCE(l.items, []) AS items,
         CASE WHEN r.sale_id IS NULL OR r.sale_id <= 0 THEN 'INVALID_ID' WHEN s.id IS NULL THEN 'NOT_FOUND'
              WHEN s.is_finalized AND r.actor_role IS DISTINCT FROM 'admin' THEN 'FINALIZED' END AS reason
  FROM r LEFT JOIN (SELECT DISTINCT ON (id) * FROM pos_sales) s ON s.id = r.sale_id
  LEFT JOIN (SELECT DISTINCT ON (id) * FROM pos_users) u ON u.id = s.user_id LEFT JOIN l ON l.sale_id = r.sale_id
)
SELECT seq, sale_id, reason, CASE WHEN reason IS NULL THEN invoice_no END AS invoice_no,
       CASE WHEN reason IS NULL THEN cashier_name END AS cashier_name,
       CASE WHEN reason IS NULL THEN payment_method END AS payment_method,
       CASE WHEN reason IS NULL THEN total END AS total, CASE WHEN reason IS NULL THEN payment END AS payment,
       CASE WHEN reason IS NULL THEN items END AS items
FROM a
