SELECT order_number, product_key, customer_key, order_date, sales_amount,
  CASE WHEN no_product AND no_customer THEN 'both' WHEN no_product THEN 'product' ELSE 'customer' END AS missing
FROM (
  SELECT f.*,
    (f.product_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_key = f.product_key)) AS no_product,
    (f.customer_key IS NULL OR NOT EXISTS (SELECT 1 FROM dim_customers c WHERE c.customer_key = f.customer_key)) AS no_customer
  FROM fact_sales f
) AS x
WHERE no_product OR no_customer
