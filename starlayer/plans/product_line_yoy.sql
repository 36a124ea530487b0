WITH yearly AS (
  SELECT product_line, CAST(year(order_date) AS INTEGER) AS year, CAST(sum(sales_amount) AS BIGINT) AS sales_amount
  FROM sales_star GROUP BY 1, 2)
SELECT y.product_line, y.year, y.sales_amount, p.sales_amount AS prev_year_sales,
  y.sales_amount - p.sales_amount AS yoy_change,
  CASE WHEN p.sales_amount <> 0 THEN CAST(y.sales_amount AS DOUBLE) / CAST(p.sales_amount AS DOUBLE) END AS yoy_ratio
FROM yearly y LEFT JOIN yearly p
  ON y.product_line IS NOT DISTINCT FROM p.product_line AND p.year = y.year - 1
