SELECT f.customer_key, max(c.customer_number) AS customer_number, max(c.country) AS country,
  count(DISTINCT f.order_number) AS orders, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
  CAST(sum(f.quantity) AS BIGINT) AS total_quantity, min(f.order_date) AS first_order, max(f.order_date) AS last_order,
  CAST(date_diff('day', max(f.order_date), DATE '2025-01-01') AS INTEGER) AS days_since_last,
  CAST(sum(f.sales_amount) AS DOUBLE) / count(DISTINCT f.order_number) AS avg_order_value
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY f.customer_key
