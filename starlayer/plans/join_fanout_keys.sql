SELECT 'customers' AS dimension, CAST(customer_id AS VARCHAR) AS business_key, count(*) AS row_count
FROM dim_customers GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'products', product_number, count(*) FROM dim_products GROUP BY 2 HAVING count(*) > 1
