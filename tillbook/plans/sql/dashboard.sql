-- The dashboard row for the clock 2025-11-20 12:00 local.
WITH s AS (SELECT id, total, created_at + INTERVAL 7 HOUR AS lt FROM pos_sales),
k AS (
  SELECT CAST(COUNT(*) FILTER (WHERE CAST(lt AS DATE) = DATE '2025-11-20') AS BIGINT) AS tx_day,
         CAST(COUNT(*) FILTER (WHERE lt >= TIMESTAMP '2025-11-14') AS BIGINT) AS tx_week,
         CAST(COUNT(*) FILTER (WHERE lt >= TIMESTAMP '2025-11-01' AND lt < TIMESTAMP '2025-12-01') AS BIGINT) AS tx_month,
         CAST(COALESCE(SUM(total) FILTER (WHERE CAST(lt AS DATE) = DATE '2025-11-20'), 0) AS BIGINT) AS revenue_day,
         CAST(COALESCE(SUM(total) FILTER (WHERE lt >= TIMESTAMP '2025-11-14'), 0) AS BIGINT) AS revenue_week,
         CAST(COALESCE(SUM(total) FILTER (WHERE lt >= TIMESTAMP '2025-11-01' AND lt < TIMESTAMP '2025-12-01'), 0) AS BIGINT) AS revenue_month
  FROM s
), u AS (
  SELECT CAST(COALESCE(SUM(i.qty) FILTER (WHERE CAST(s.lt AS DATE) = DATE '2025-11-20'), 0) AS BIGINT) AS units_day,
         CAST(COALESCE(SUM(i.qty) FILTER (WHERE s.lt >= TIMESTAMP '2025-11-14'), 0) AS BIGINT) AS units_week,
         CAST(COALESCE(SUM(i.qty) FILTER (WHERE s.lt >= TIMESTAMP '2025-11-01' AND s.lt < TIMESTAMP '2025-12-01'), 0) AS BIGINT) AS units_month
  FROM pos_sale_items i JOIN s ON s.id = i.sale_id
), c AS (
  SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM pos_users) AS user_count, CAST(COUNT(*) AS BIGINT) AS product_count,
         CAST(COUNT(*) FILTER (WHERE stock > 0) AS BIGINT) AS in_stock,
         CAST(COUNT(*) FILTER (WHERE NOT (stock > 0)) AS BIGINT) AS out_of_stock
  FROM pos_products
), d AS (
  SELECT r AS pos, DATE '2025-11-14' + CAST(r AS INTEGER) AS day FROM range(7) t(r)
), t AS (
  SELECT list({'label': strftime(d.day, '%d/%m'), 'revenue': CAST(COALESCE(x.rev, 0) AS BIGINT)} ORDER BY d.pos) AS trend
  FROM d LEFT JOIN (SELECT CAST(lt AS DATE) AS day, SUM(total) AS rev FROM s GROUP BY 1) x ON x.day = d.day
), b0 AS (
  SELECT i.product_id, i.name, CAST(SUM(i.qty) AS BIGINT) AS qty, CAST(SUM(i.subtotal) AS BIGINT) AS revenue
  FROM pos_sale_items i JOIN s ON s.id = i.sale_id
  WHERE s.lt >= TIMESTAMP '2025-11-01' AND s.lt < TIMESTAMP '2025-12-01'
  GROUP BY 1, 2
), b1 AS (
  SELECT *, row_number() OVER (ORDER BY qty DESC, revenue DESC, name, product_id) AS rk FROM b0 QUALIFY rk <= 10
), b AS (
  SELECT COALESCE(list({'product_id': product_id, 'name': name, 'qty': qty, 'revenue': revenue} ORDER BY rk), []) AS best_sellers FROM b1
)
SELECT k.*, u.*, c.*, t.trend, b.best_sellers FROM k, u, c, t, b
