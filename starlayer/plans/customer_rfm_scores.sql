SELECT customer_key, CAST(r_score AS INTEGER) AS r_score, CAST(f_score AS INTEGER) AS f_score, CAST(m_score AS INTEGER) AS m_score,
  CAST(r_score * 100 + f_score * 10 + m_score AS INTEGER) AS rfm
FROM (
  SELECT customer_key,
    6 - ntile(5) OVER (ORDER BY days_since_last ASC NULLS LAST, customer_key) AS r_score,
    6 - ntile(5) OVER (ORDER BY orders DESC NULLS LAST, customer_key) AS f_score,
    6 - ntile(5) OVER (ORDER BY total_sales DESC NULLS LAST, customer_key) AS m_score
  FROM (SELECT f.customer_key, max(c.customer_number) AS customer_number, max(c.country) AS country,
  count(DISTINCT f.order_number) AS orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity, min(f.order_date) AS first_order, max(f.order_date) AS last_order,
  CAST(date_diff('day', max(f.order_date), DATE '2025-01-01') AS INTEGER) AS days_since_last,
  CAST(sum(f.sales_amount) AS DOUBLE) / count(DISTINCT f.order_number) AS avg_order_value
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.customer_key) AS c WHERE customer_key IS NOT NULL AND last_order IS NOT NULL) AS s
