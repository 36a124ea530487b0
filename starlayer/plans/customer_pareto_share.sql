WITH ranked AS (
  SELECT total_sales, row_number() OVER (ORDER BY total_sales DESC NULLS LAST, customer_key) AS pos, count(*) OVER () AS n
  FROM (SELECT f.customer_key, max(c.customer_number) AS customer_number, max(c.country) AS country,
  count(DISTINCT f.order_number) AS orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity, min(f.order_date) AS first_order, max(f.order_date) AS last_order,
  CAST(date_diff('day', max(f.order_date), DATE '2025-01-01') AS INTEGER) AS days_since_last,
  CAST(sum(f.sales_amount) AS DOUBLE) / count(DISTINCT f.order_number) AS avg_order_value
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.customer_key) AS c WHERE customer_key IS NOT NULL),
pcts AS (SELECT unnest([1, 5, 10, 20, 50, 100]) AS percent)
SELECT CAST(p.percent AS INTEGER) AS percent, CAST((p.percent * max(r.n) + 99) // 100 AS BIGINT) AS top_customers,
  CAST(coalesce(sum(r.total_sales) FILTER (WHERE r.pos <= (p.percent * r.n + 99) // 100), 0) AS DOUBLE)
    / CAST(sum(r.total_sales) AS DOUBLE) AS sales_share
FROM pcts p CROSS JOIN ranked r
GROUP BY p.percent
