-- Each sale with cashier name and its lines nested in line-id order.
WITH l AS (
  SELECT sale_id, list({'id': id, 'product_id': product_id, 'name': name, 'price': price,
                        'qty': qty, 'subtotal': subtotal} ORDER BY id) AS items
  FROM pos_sale_items GROUP BY sale_id
)
SELECT s.id, s.invoice_no, s.user_id, COALESCE(u.username, '-') AS cashier_name, s.payment_method,
       s.total, s.payment, s.change_amount, COALESCE(s.is_finalized, false) AS is_finalized,
       s.created_at, COALESCE(l.items, []) AS items
FROM pos_sales s LEFT JOIN pos_users u ON u.id = s.user_id LEFT JOIN l ON l.sale_id = s.id
