SELECT lines, count(*) AS orders, avg(order_amount) AS avg_order_amount
FROM (SELECT order_number, count(*) AS lines, count(DISTINCT product_key) AS distinct_products,
  CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(sales_amount) AS BIGINT) AS order_amount,
  min(customer_key) AS customer_key, min(order_date) AS order_date, max(shipping_date) AS shipping_date
FROM fact_sales GROUP BY order_number) AS o GROUP BY lines
