-- Checkout outcomes applied one request at a time in seq order, carrying stock, per-day invoice serials
-- and the number of accepted sales through the recursion.
WITH RECURSIVE r AS (
  SELECT DISTINCT ON (seq) * FROM sale_requests WHERE op = 'create' ORDER BY seq
), v AS (
  SELECT *,
    CASE WHEN items IS NULL OR len(items) = 0 THEN 'EMPTY_CART'
         WHEN len(list_filter(items, lambda x: NOT COALESCE(x.product_id > 0 AND x.qty > 0
              AND x.qty = floor(x.qty) AND x.qty < 9.2e18, false))) > 0 THEN 'INVALID_ITEM'
         WHEN actor_id IS NULL OR actor_id <= 0 THEN 'INVALID_USER'
         WHEN (CASE WHEN payment_method IS NULL OR payment_method = '' THEN 'tunai' ELSE lower(payment_method) END)
              NOT IN ('tunai', 'qris') THEN 'INVALID_METHOD' END AS vreason
  FROM r
), lines AS (
  SELECT seq, CAST(generate_subscripts(items, 1) AS BIGINT) AS pos, unnest(items) AS l FROM v WHERE vreason IS NULL
), priced AS (
  SELECT lines.seq, lines.pos, lines.l.product_id AS pid, CAST(lines.l.qty AS BIGINT) AS q,
         p.id IS NOT NULL AS known, p.price
  FROM lines LEFT JOIN pos_products p ON p.id = lines.l.product_id
), b AS (
  SELECT seq, list({'pos': pos, 'pid': pid, 'q': q, 'known': known} ORDER BY pos) AS ls,
         CAST(SUM(price * q) AS BIGINT) AS total
  FROM priced GROUP BY seq
), sums AS (
  SELECT seq, list({'pid': pid, 'q': q}) AS needs
  FROM (SELECT seq, pid, CAST(SUM(q) AS BIGINT) AS q FROM priced WHERE known GROUP BY 1, 2) GROUP BY seq
), req AS (
  SELECT v.seq, v.vreason, COALESCE(v.payment, 0) AS pay, b.ls, b.total, s.needs,
         strftime(v.created_at + INTERVAL 7 HOUR, 'INV/%y/%m/%d/') AS prefix,
         v.actor_id IN (SELECT id FROM pos_users) AS user_known,
         row_number() OVER (ORDER BY v.seq) AS k
  FROM v LEFT JOIN b ON b.seq = v.seq LEFT JOIN sums s ON s.seq = v.seq
), walk(k, seq, reason, sale_id, invoice_no, total, change_amount, stock, serials, n_acc) AS (
  SELECT CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT),
         CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT),
         (SELECT map_from_entries(list({'k': id, 'v': stock})) FROM pos_products),
         (SELECT map_from_entries(list({'k': prefix, 'v': CAST(COALESCE(base, 0) AS BIGINT)})) FROM (
            SELECT regexp_extract(invoice_no, '^(.*/)', 1) AS prefix,
                   arg_max(TRY_CAST(regexp_extract(invoice_no, '([^/]*)$', 1) AS BIGINT), id) AS base
            FROM pos_sales GROUP BY 1)),
         CAST(0 AS BIGINT)
  UNION ALL
  SELECT q.k, q.seq, d.reason,
         CASE WHEN d.reason IS NULL THEN greatest((SELECT MAX(id) FROM pos_sales), (SELECT MAX(last_sale_id) FROM pos_sale_counters)) + w.n_acc + 1 END,
         CASE WHEN d.reason IS NULL THEN q.prefix || printf('%05d', COALESCE(w.serials[q.prefix], 0) + 1) END,
         CASE WHEN d.reason IS NULL THEN q.total END,
         CASE WHEN d.reason IS NULL THEN CAST(q.pay AS BIGINT) - q.total END,
         CASE WHEN d.reason IS NULL
              THEN map_concat(w.stock, map_from_entries(list_transform(q.needs,
                     lambda n: {'k': n.pid, 'v': CAST(w.stock[n.pid] - n.q AS BIGINT)})))
              ELSE w.stock END,
         CASE WHEN d.reason IS NULL
              THEN map_concat(w.serials, map_from_entries([{'k': q.prefix,
                     'v': CAST(COALESCE(w.serials[q.prefix], 0) + 1 AS BIGINT)}]))
              ELSE w.serials END,
         w.n_acc + CASE WHEN d.reason IS NULL THEN 1 ELSE 0 END
  FROM walk w JOIN req q ON q.k = w.k + 1,
       LATERAL (SELECT list_filter(q.ls, lambda x: NOT x.known OR x.q > w.stock[x.pid])[1] AS bad) f,
       LATERAL (SELECT COALESCE(q.vreason,
         CASE WHEN f.bad IS NOT NULL THEN CASE WHEN NOT f.bad.known THEN 'UNKNOWN_PRODUCT' ELSE 'INSUFFICIENT_STOCK' END END,
         CASE WHEN q.pay <> floor(q.pay) OR q.pay < q.total THEN 'UNDERPAID' END,
         CASE WHEN NOT q.user_known THEN 'UNKNOWN_USER' END,
         CASE WHEN NOT list_bool_and(list_transform(q.needs, lambda n: n.q <= w.stock[n.pid])) THEN 'INSUFFICIENT_STOCK' END
       ) AS reason) d
)
SELECT seq, reason IS NULL AS accepted, reason, sale_id, invoice_no, total, change_amount FROM walk WHERE k > 0
