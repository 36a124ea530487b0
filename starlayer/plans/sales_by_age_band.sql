SELECT age_band, count(DISTINCT customer_key) AS customers, count(DISTINCT order_number) AS orders,
  CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM (
  SELECT f.customer_key, f.order_number, f.sales_amount,
    CASE WHEN c.birthdate IS NULL THEN 'unknown'
      WHEN (year(DATE '2025-01-01') - year(c.birthdate) - CASE WHEN month(c.birthdate) < 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) <= 1) THEN 0 ELSE 1 END) < 20 THEN 'under 20'
      WHEN (year(DATE '2025-01-01') - year(c.birthdate) - CASE WHEN month(c.birthdate) < 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) <= 1) THEN 0 ELSE 1 END) < 30 THEN '20-29'
      WHEN (year(DATE '2025-01-01') - year(c.birthdate) - CASE WHEN month(c.birthdate) < 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) <= 1) THEN 0 ELSE 1 END) < 40 THEN '30-39'
      WHEN (year(DATE '2025-01-01') - year(c.birthdate) - CASE WHEN month(c.birthdate) < 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) <= 1) THEN 0 ELSE 1 END) < 50 THEN '40-49'
      WHEN (year(DATE '2025-01-01') - year(c.birthdate) - CASE WHEN month(c.birthdate) < 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) <= 1) THEN 0 ELSE 1 END) < 60 THEN '50-59'
      WHEN (year(DATE '2025-01-01') - year(c.birthdate) - CASE WHEN month(c.birthdate) < 1 OR (month(c.birthdate) = 1 AND day(c.birthdate) <= 1) THEN 0 ELSE 1 END) < 70 THEN '60-69'
      ELSE '70 and over' END AS age_band
  FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key) AS b
GROUP BY age_band
