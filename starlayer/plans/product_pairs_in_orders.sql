WITH lines AS (
  SELECT DISTINCT order_number, product_key FROM fact_sales WHERE product_key IS NOT NULL),
total AS (SELECT count(DISTINCT order_number) AS n FROM lines),
single AS (SELECT product_key, count(*) AS n FROM lines GROUP BY product_key),
pairs AS (
  SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS orders
  FROM lines a JOIN lines b ON a.order_number = b.order_number AND a.product_key < b.product_key
  GROUP BY 1, 2 HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, p.orders, sa.n AS orders_a, sb.n AS orders_b,
  CAST(p.orders AS DOUBLE) * t.n / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM pairs p
JOIN single sa ON sa.product_key = p.product_a
JOIN single sb ON sb.product_key = p.product_b
CROSS JOIN total t
