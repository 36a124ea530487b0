SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, count(*) AS lines, count(DISTINCT order_number) AS orders,
  CAST(sum(sales_amount) AS BIGINT) AS sales_amount
FROM fact_sales GROUP BY 1
