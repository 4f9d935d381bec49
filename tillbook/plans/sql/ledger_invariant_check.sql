-- Breaks of line arithmetic, sale totals, change, empty sales and orphan lines.
WITH lt AS (SELECT sale_id, SUM(subtotal) AS s, COUNT(*) AS n FROM pos_sale_items GROUP BY sale_id)
SELECT 'LINE_SUBTOTAL' AS rule, sale_id, id AS line_id FROM pos_sale_items
WHERE subtotal IS DISTINCT FROM price * qty
UNION ALL
SELECT 'SALE_TOTAL', s.id, CAST(NULL AS BIGINT) FROM pos_sales s LEFT JOIN lt ON lt.sale_id = s.id
WHERE s.total IS DISTINCT FROM COALESCE(lt.s, 0)
UNION ALL
SELECT 'SALE_CHANGE', id, CAST(NULL AS BIGINT) FROM pos_sales
WHERE change_amount IS DISTINCT FROM payment - total OR change_amount < 0
UNION ALL
SELECT 'EMPTY_SALE', s.id, CAST(NULL AS BIGINT) FROM pos_sales s
WHERE NOT EXISTS (SELECT 1 FROM pos_sale_items i WHERE i.sale_id = s.id)
UNION ALL
SELECT 'ORPHAN_LINE', sale_id, id FROM pos_sale_items i
WHERE NOT EXISTS (SELECT 1 FROM pos_sales s WHERE s.id = i.sale_id)
