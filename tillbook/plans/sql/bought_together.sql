-- The four in-stock products that share the most sales with each product.
WITH b AS (SELECT DISTINCT sale_id, product_id FROM pos_sale_items WHERE sale_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, COUNT(*) AS sales FROM b GROUP BY 1),
p AS (
  SELECT x.product_id, y.product_id AS companion_id, COUNT(*) AS sales_together
  FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id <> y.product_id
  WHERE y.product_id IN (SELECT id FROM pos_products WHERE stock > 0) GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY sales_together DESC, companion_id) AS INTEGER) AS rank FROM p
)
SELECT r.product_id, r.rank, r.companion_id, r.sales_together, r.sales_together / n.sales AS share
FROM r JOIN n ON n.product_id = r.product_id WHERE r.rank <= 4
