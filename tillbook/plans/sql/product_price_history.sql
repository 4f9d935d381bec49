-- Runs of selling days on which most units of a product went at the same price.
WITH l AS (
  SELECT i.product_id, CAST(s.created_at + INTERVAL 7 HOUR AS DATE) AS d, i.price, i.qty, i.subtotal
  FROM pos_sale_items i JOIN pos_sales s ON s.id = i.sale_id
), p AS (
  SELECT DISTINCT ON (product_id, d) product_id, d, price
  FROM (SELECT product_id, d, price, SUM(qty) AS n FROM l GROUP BY ALL) ORDER BY product_id, d, n DESC, price DESC
), g AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY d) - row_number() OVER (PARTITION BY product_id, price ORDER BY d) AS island FROM p
), r AS (
  SELECT product_id, price, MIN(d) AS first_date, MAX(d) AS last_date, COUNT(*) AS selling_days FROM g GROUP BY product_id, price, island
), t AS (
  SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY first_date) AS previous_price FROM r
)
SELECT t.product_id, first_date, last_date, t.price, previous_price, selling_days,
       CAST(SUM(l.qty) AS BIGINT) AS units, CAST(SUM(l.subtotal) AS BIGINT) AS revenue
FROM t JOIN l ON l.product_id = t.product_id AND l.d BETWEEN first_date AND last_date
GROUP BY ALL
