SELECT cohort_month, months_since, max(active_customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS cohort_size,
  active_customers,
  CAST(active_customers AS DOUBLE) / max(active_customers) FILTER (WHERE months_since = 0) OVER (PARTITION BY cohort_month) AS retention
FROM (
  SELECT cohort_month,
    CAST((year(month) - year(cohort_month)) * 12 + month(month) - month(cohort_month) AS INTEGER) AS months_since,
    count(*) AS active_customers
  FROM (SELECT customer_key, month, min(month) OVER (PARTITION BY customer_key) AS cohort_month FROM (
    SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM fact_sales
    WHERE customer_key IS NOT NULL AND order_date IS NOT NULL) AS a) AS cm GROUP BY 1, 2) AS g
