-- Stock before and after returning the quantities of sales named by void requests.
WITH v AS (SELECT DISTINCT sale_id FROM sale_requests WHERE op = 'void' AND sale_id IN (SELECT id FROM pos_sales)),
ret AS (SELECT product_id, SUM(qty) AS q FROM pos_sale_items WHERE sale_id IN (SELECT sale_id FROM v) GROUP BY 1)
SELECT p.id AS product_id, p.stock AS stock_before, CAST(COALESCE(ret.q, 0) AS BIGINT) AS returned,
       CAST(p.stock + COALESCE(ret.q, 0) AS BIGINT) AS stock_after
FROM pos_products p LEFT JOIN ret ON ret.product_id = p.id
