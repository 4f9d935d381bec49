-- Amendment outcomes applied one request at a time in seq order, carrying stock through the recursion.
WITH RECURSIVE r AS (
  SELECT DISTINCT ON (seq) * FROM sale_requests WHERE op = 'update' ORDER BY seq
), v AS (
  SELECT r.*, s.id IS NOT NULL AS found, COALESCE(s.is_finalized, false) AS final,
         CASE WHEN r.payment_method IS NULL OR r.payment_method = '' THEN 'tunai'
              ELSE lower(r.payment_method) END AS method
  FROM r LEFT JOIN pos_sales s ON s.id = r.sale_id
), lines AS (
  SELECT seq, unnest(items) AS l FROM v
  WHERE items IS NOT NULL AND len(items) > 0
), new_q AS (
  SELECT lines.seq, lines.l.product_id AS pid, CAST(SUM(CAST(lines.l.qty AS BIGINT)) AS BIGINT) AS nq,
         bool_and(p.id IS NOT NULL) AS known, CAST(SUM(p.price * CAST(lines.l.qty AS BIGINT)) AS BIGINT) AS amount
  FROM lines LEFT JOIN pos_products p ON p.id = lines.l.product_id
  WHERE lines.l.product_id > 0 AND lines.l.qty > 0 AND lines.l.qty = floor(lines.l.qty) AND lines.l.qty < 9.2e18
  GROUP BY 1, 2
), old_q AS (
  SELECT v.seq, i.product_id AS pid, CAST(SUM(i.qty) AS BIGINT) AS oq, bool_and(p.id IS NOT NULL) AS known
  FROM v JOIN pos_sale_items i ON i.sale_id = v.sale_id LEFT JOIN pos_products p ON p.id = i.product_id
  GROUP BY 1, 2
), both_q AS (
  SELECT COALESCE(n.seq, o.seq) AS seq, COALESCE(n.pid, o.pid) AS pid, COALESCE(n.nq, 0) AS nq,
         COALESCE(o.oq, 0) AS oq, n.seq IS NOT NULL AS c,
         COALESCE(n.known, true) AND COALESCE(o.known, true) AS known, n.amount
  FROM new_q n FULL JOIN old_q o ON n.seq = o.seq AND n.pid = o.pid
), g AS (
  SELECT seq, list({'pid': pid, 'nq': nq, 'oq': oq, 'c': c}) AS needs, bool_and(known) AS known,
         CAST(SUM(amount) AS BIGINT) AS total
  FROM both_q GROUP BY seq
), req AS (
  SELECT v.seq, v.sale_id, COALESCE(v.payment, 0) AS pay, g.needs, g.total,
    CASE WHEN v.sale_id IS NULL OR v.sale_id <= 0 THEN 'INVALID_ID'
         WHEN v.items IS NULL OR len(v.items) = 0 THEN 'EMPTY_CART'
         WHEN len(list_filter(v.items, lambda x: NOT COALESCE(x.product_id > 0 AND x.qty > 0
              AND x.qty = floor(x.qty) AND x.qty < 9.2e18, false))) > 0 THEN 'INVALID_ITEM'
         WHEN v.method NOT IN ('tunai', 'qris') THEN 'INVALID_METHOD'
         WHEN NOT v.found THEN 'NOT_FOUND' END AS pre,
    CASE WHEN v.final AND v.actor_role IS DISTINCT FROM 'admin' THEN 'FINALIZED'
         WHEN NOT g.known THEN 'UNKNOWN_PRODUCT' END AS sale_reason,
    row_number() OVER (ORDER BY v.seq) AS k
  FROM v LEFT JOIN g ON g.seq = v.seq
), walk(k, seq, sale_id, reason, total, change_amount, stock, amended) AS (
  SELECT CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR),
         CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
         (SELECT map_from_entries(list({'k': id, 'v': stock})) FROM pos_products), CAST([] AS BIGINT[])
  UNION ALL
  SELECT q.k, q.seq, q.sale_id, d.reason,
         CASE WHEN d.reason IS NULL THEN q.total END,
         CASE WHEN d.reason IS NULL THEN CAST(q.pay AS BIGINT) - q.total END,
         CASE WHEN d.reason IS NULL
              THEN map_concat(w.stock, map_from_entries(list_transform(q.needs,
                     lambda n: {'k': n.pid, 'v': CAST(w.stock[n.pid] + n.oq - n.nq AS BIGINT)})))
              ELSE w.stock END,
         CASE WHEN d.reason IS NULL THEN list_append(w.amended, q.sale_id) ELSE w.amended END
  FROM walk w JOIN req q ON q.k = w.k + 1,
       LATERAL (SELECT COALESCE(q.pre,
         CASE WHEN list_contains(w.amended, q.sale_id) THEN 'DUPLICATE_IN_BATCH' END, q.sale_reason,
         CASE WHEN NOT list_bool_and(list_transform(q.needs,
              lambda n: NOT n.c OR n.nq <= w.stock[n.pid] + n.oq)) THEN 'INSUFFICIENT_STOCK' END,
         CASE WHEN q.pay <> floor(q.pay) OR q.pay < q.total THEN 'UNDERPAID' END) AS reason) d
)
SELECT seq, sale_id, reason IS NULL AS accepted, reason, total, change_amount FROM walk WHERE k > 0
