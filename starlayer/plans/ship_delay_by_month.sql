SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS lines,
  avg(date_diff('day', order_date, shipping_date)) AS avg_delay_days,
  CAST(min(date_diff('day', order_date, shipping_date)) AS INTEGER) AS min_delay_days,
  CAST(max(date_diff('day', order_date, shipping_date)) AS INTEGER) AS max_delay_days,
  count(*) FILTER (WHERE due_date IS NOT NULL AND due_date < shipping_date) AS late_lines
FROM fact_sales WHERE order_date IS NOT NULL AND shipping_date IS NOT NULL
GROUP BY 1
