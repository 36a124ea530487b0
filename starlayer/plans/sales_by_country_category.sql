SELECT country, category,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
  count(*) AS lines,
  count(DISTINCT order_number) AS orders
FROM sales_star
GROUP BY country, category
