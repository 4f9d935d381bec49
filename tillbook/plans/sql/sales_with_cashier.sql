-- Every sale with its cashier's current username, or '-'.
SELECT s.id AS sale_id, s.user_id, COALESCE(u.username, '-') AS cashier_name
FROM pos_sales s LEFT JOIN pos_users u ON u.id = s.user_id
