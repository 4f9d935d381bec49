-- Sales with the current schema's defaults for missing flag and method.
SELECT id, invoice_no, user_id, COALESCE(payment_method, 'tunai') AS payment_method, total, payment,
       change_amount, COALESCE(is_finalized, false) AS is_finalized, created_at
FROM pos_sales
