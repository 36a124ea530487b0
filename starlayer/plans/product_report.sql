SELECT product_key, product_name, category, total_sales, total_quantity, customers, total_sales - line_cost AS margin,
  CAST(rank() OVER (PARTITION BY category ORDER BY total_sales DESC NULLS LAST) AS INTEGER) AS category_rank
FROM (
  SELECT f.product_key, max(p.product_name) AS product_name, max(p.category) AS category,
    CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
    count(DISTINCT f.customer_key) AS customers,
    CAST(coalesce(sum(CAST(f.quantity AS BIGINT) * p.cost), 0) AS BIGINT) AS line_cost
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
  GROUP BY f.product_key) AS g
