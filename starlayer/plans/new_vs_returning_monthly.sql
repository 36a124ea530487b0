SELECT month, count(*) AS active_customers, count(*) FILTER (WHERE month = cohort_month) AS new_customers,
  count(*) FILTER (WHERE month <> cohort_month) AS returning_customers
FROM (SELECT customer_key, month, min(month) OVER (PARTITION BY customer_key) AS cohort_month FROM (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) AS a) AS cm GROUP BY month
