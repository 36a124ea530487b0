SELECT month, total_sales, total_quantity, orders, customers,
  CASE WHEN month IS NOT NULL THEN CAST(sum(total_sales) OVER (PARTITION BY month IS NULL ORDER BY month
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) END AS running_sales,
  CASE WHEN month IS NOT NULL THEN total_sales - lag(total_sales) OVER (PARTITION BY month IS NULL ORDER BY month) END AS sales_change
FROM (
  SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
    CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS orders,
    count(DISTINCT customer_key) AS customers
  FROM fact_sales GROUP BY 1) AS m
