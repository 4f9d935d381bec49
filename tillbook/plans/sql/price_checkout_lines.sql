-- Each basket element of distinct create/update requests, priced from the catalog.
WITH r AS (SELECT DISTINCT ON (seq) * FROM sale_requests WHERE op IN ('create', 'update') ORDER BY seq),
l AS (
  SELECT seq, CAST(generate_subscripts(items, 1) AS INTEGER) AS position, unnest(items) AS line
  FROM r WHERE items IS NOT NULL
)
SELECT l.seq, l.position, l.line.product_id AS product_id, l.line.qty AS qty, p.name, p.price,
       CASE WHEN p.id IS NOT NULL AND l.line.qty = floor(l.line.qty) AND abs(l.line.qty) < 9.2e18
            THEN p.price * CAST(l.line.qty AS BIGINT) END AS subtotal,
       p.id IS NOT NULL AS known
FROM l LEFT JOIN pos_products p ON p.id = l.line.product_id
