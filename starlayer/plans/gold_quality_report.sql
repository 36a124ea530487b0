SELECT table_name, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (
  SELECT 'dim_customers' AS table_name, 'customer_key_unique' AS rule,
    (SELECT count(*) FROM (SELECT customer_key FROM dim_customers GROUP BY 1 HAVING count(*) > 1) AS d) AS violations
  UNION ALL SELECT 'dim_customers', 'customer_id_fanout',
    (SELECT count(*) FROM (SELECT customer_id FROM dim_customers GROUP BY 1 HAVING count(*) > 1) AS d)
  UNION ALL SELECT 'dim_products', 'product_key_unique',
    (SELECT count(*) FROM (SELECT product_key FROM dim_products GROUP BY 1 HAVING count(*) > 1) AS d)
  UNION ALL SELECT 'dim_products', 'product_number_fanout',
    (SELECT count(*) FROM (SELECT product_number FROM dim_products GROUP BY 1 HAVING count(*) > 1) AS d)
  UNION ALL SELECT 'fact_sales', 'missing_product', count(*) FROM fact_sales f
    WHERE f.product_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)
  UNION ALL SELECT 'fact_sales', 'missing_customer', count(*) FROM fact_sales f
    WHERE f.customer_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)
) AS r
