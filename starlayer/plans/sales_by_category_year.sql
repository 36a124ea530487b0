SELECT category, year, sales_amount, quantity, orders,
  CASE WHEN sum(sales_amount) OVER (PARTITION BY year) <> 0
    THEN CAST(sales_amount AS DOUBLE) / CAST(sum(sales_amount) OVER (PARTITION BY year) AS DOUBLE) END AS year_share
FROM (
  SELECT category, CAST(year(order_date) AS INTEGER) AS year, CAST(sum(sales_amount) AS BIGINT) AS sales_amount,
    CAST(sum(quantity) AS BIGINT) AS quantity, count(DISTINCT order_number) AS orders
  FROM sales_star GROUP BY 1, 2) AS g
