-- Edit, finalize and delete rights per sale and role.
SELECT s.id AS sale_id, r.role,
       r.role = 'admin' OR NOT COALESCE(s.is_finalized, false) AS can_edit,
       NOT COALESCE(s.is_finalized, false) AS can_finalize,
       r.role = 'admin' AS can_delete
FROM pos_sales s, (VALUES ('admin'), ('user')) r(role)
