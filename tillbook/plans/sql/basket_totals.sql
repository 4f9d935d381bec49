-- Totals of checkout baskets whose every line is a known product with a whole quantity above 0.
WITH r AS (SELECT DISTINCT ON (seq) * FROM sale_requests WHERE op = 'create' ORDER BY seq),
l AS (SELECT seq, unnest(items) AS line FROM r WHERE items IS NOT NULL AND len(items) > 0),
g AS (
  SELECT l.seq,
         bool_and(COALESCE(p.id IS NOT NULL AND l.line.qty > 0 AND l.line.qty = floor(l.line.qty) AND l.line.qty < 9.2e18, false)) AS ok,
         SUM(CASE WHEN p.id IS NOT NULL AND l.line.qty = floor(l.line.qty) AND l.line.qty < 9.2e18 THEN p.price * CAST(l.line.qty AS BIGINT) END) AS total
  FROM l LEFT JOIN pos_products p ON p.id = l.line.product_id GROUP BY l.seq
)
SELECT g.seq, CAST(g.total AS BIGINT) AS total, COALESCE(r.payment, 0) - g.total AS change_due,
       (COALESCE(r.payment, 0) <> floor(COALESCE(r.payment, 0)) OR COALESCE(r.payment, 0) < g.total) AS underpaid
FROM g JOIN r ON r.seq = g.seq WHERE g.ok
