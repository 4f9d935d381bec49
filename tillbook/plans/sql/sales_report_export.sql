-- The nine-column history report of the 100,000 highest-id sales.
SELECT CAST(row_number() OVER (ORDER BY s.id DESC) AS INTEGER) AS no, s.invoice_no AS invoice,
       COALESCE(u.username, '-') AS cashier, upper(COALESCE(s.payment_method, 'tunai')) AS method,
       s.total, s.payment, s.change_amount AS change,
       CASE WHEN s.is_finalized THEN 'Selesai' ELSE 'Draft' END AS status,
       strftime(s.created_at + INTERVAL 7 HOUR, '%-d/%-m/%Y, %H.%M.%S') AS time
FROM pos_sales s LEFT JOIN pos_users u ON u.id = s.user_id
QUALIFY no <= 100000
