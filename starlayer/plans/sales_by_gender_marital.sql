SELECT s.gender, c.marital_status, count(DISTINCT s.customer_key) AS customers,
  CAST(sum(s.sales_amount) AS BIGINT) AS sales_amount, CAST(sum(s.quantity) AS BIGINT) AS quantity
FROM sales_star s LEFT JOIN dim_customers c ON s.customer_key = c.customer_key
GROUP BY 1, 2
