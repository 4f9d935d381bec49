-- The 50 highest-id sales with the cashier's current name.
SELECT CAST(row_number() OVER (ORDER BY s.id DESC) AS INTEGER) AS position, s.id, s.invoice_no,
       COALESCE(u.username, '-') AS cashier_name, s.payment_method, s.total, s.payment,
       s.change_amount, COALESCE(s.is_finalized, false) AS is_finalized, s.created_at
FROM pos_sales s LEFT JOIN pos_users u ON u.id = s.user_id
QUALIFY position <= 50
