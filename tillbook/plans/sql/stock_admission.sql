-- Baskets decided one at a time in seq order against stock left by the accepted ones before them.
WITH RECURSIVE r AS (
  SELECT DISTINCT ON (seq) seq, items FROM sale_requests WHERE op = 'create' ORDER BY seq
), shaped AS (
  SELECT seq, items FROM r
  WHERE items IS NOT NULL AND len(items) > 0
    AND len(list_filter(items, lambda x: NOT COALESCE(x.product_id > 0 AND x.qty > 0
        AND x.qty = floor(x.qty) AND x.qty < 9.2e18, false))) = 0
), lines AS (
  SELECT seq, unnest(items) AS l FROM shaped
), unknown AS (
  SELECT DISTINCT lines.seq FROM lines LEFT JOIN pos_products p ON p.id = lines.l.product_id WHERE p.id IS NULL
), need AS (
  SELECT seq, l.product_id AS pid, CAST(SUM(CAST(l.qty AS BIGINT)) AS BIGINT) AS q
  FROM lines WHERE seq NOT IN (SELECT seq FROM unknown) GROUP BY 1, 2
), baskets AS (
  SELECT seq, list({'pid': pid, 'q': q}) AS needs FROM need GROUP BY seq
), ordered AS (
  SELECT seq, needs, row_number() OVER (ORDER BY seq) AS k FROM baskets
), walk(k, seq, accepted, stock) AS (
  SELECT CAST(0 AS BIGINT), CAST(NULL AS BIGINT), CAST(NULL AS BOOLEAN),
         (SELECT map_from_entries(list({'k': id, 'v': stock})) FROM pos_products)
  UNION ALL
  SELECT o.k, o.seq, f.fits,
         CASE WHEN f.fits
              THEN map_concat(w.stock, map_from_entries(list_transform(o.needs,
                     lambda n: {'k': n.pid, 'v': CAST(w.stock[n.pid] - n.q AS BIGINT)})))
              ELSE w.stock END
  FROM walk w JOIN ordered o ON o.k = w.k + 1,
       LATERAL (SELECT list_bool_and(list_transform(o.needs, lambda n: n.q <= w.stock[n.pid])) AS fits) f
)
SELECT seq, accepted FROM walk WHERE k > 0
