-- Final carts: each (cart, product) pair's distinct events folded in event-id order, starting from the
-- cart's editing sale.
WITH RECURSIVE e AS (
  SELECT DISTINCT ON (event_id) * FROM cart_events ORDER BY event_id
), ed AS (
  SELECT cart_id, MIN(editing_sale_id) AS sid FROM e GROUP BY cart_id
), held AS (
  SELECT sale_id, product_id, CAST(SUM(qty) AS BIGINT) AS q FROM pos_sale_items GROUP BY 1, 2
), start AS (
  SELECT ed.cart_id, h.product_id, h.q FROM ed JOIN held h ON h.sale_id = ed.sid
), pairs AS (
  SELECT cart_id, product_id FROM e UNION SELECT cart_id, product_id FROM start
), allow AS (
  SELECT pairs.cart_id, pairs.product_id, COALESCE(p.stock, 0) + COALESCE(h.q, 0) AS lim,
         p.id IS NOT NULL AS known
  FROM pairs LEFT JOIN ed ON ed.cart_id = pairs.cart_id
  LEFT JOIN pos_products p ON p.id = pairs.product_id
  LEFT JOIN held h ON h.sale_id = ed.sid AND h.product_id = pairs.product_id
), ev AS (
  SELECT cart_id, product_id, op, qty,
         COALESCE(qty > 0 AND qty = floor(qty) AND qty < 9.2e18, false) AS whole,
         row_number() OVER (PARTITION BY cart_id, product_id ORDER BY event_id) AS k
  FROM e
), walk(cart_id, product_id, k, q) AS (
  SELECT a.cart_id, a.product_id, CAST(0 AS BIGINT), s.q
  FROM allow a LEFT JOIN start s ON s.cart_id = a.cart_id AND s.product_id = a.product_id
  UNION ALL
  SELECT w.cart_id, w.product_id, ev.k,
    CASE WHEN ev.op = 'add' AND a.known AND ev.whole AND COALESCE(w.q, 0) + ev.qty <= a.lim
              THEN COALESCE(w.q, 0) + CAST(ev.qty AS BIGINT)
         WHEN ev.op = 'set' AND w.q IS NOT NULL AND ev.whole AND ev.qty <= a.lim
              THEN CAST(ev.qty AS BIGINT)
         WHEN ev.op = 'remove' THEN CAST(NULL AS BIGINT)
         ELSE w.q END
  FROM walk w JOIN ev ON ev.cart_id = w.cart_id AND ev.product_id = w.product_id AND ev.k = w.k + 1
  JOIN allow a ON a.cart_id = w.cart_id AND a.product_id = w.product_id
), last AS (
  SELECT cart_id, product_id, q FROM walk
  QUALIFY row_number() OVER (PARTITION BY cart_id, product_id ORDER BY k DESC) = 1
)
SELECT cart_id, product_id, q AS qty FROM last WHERE q IS NOT NULL
