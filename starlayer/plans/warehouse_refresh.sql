SELECT 'bronze' AS layer, 'crm_cust_info' AS table_name, count(*) AS rows_written FROM crm_cust_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_prd_info' AS table_name, count(*) AS rows_written FROM crm_prd_info
UNION ALL
SELECT 'bronze' AS layer, 'crm_sales_details' AS table_name, count(*) AS rows_written FROM crm_sales_details
UNION ALL
SELECT 'bronze' AS layer, 'erp_cust_az12' AS table_name, count(*) AS rows_written FROM erp_cust_az12
UNION ALL
SELECT 'bronze' AS layer, 'erp_loc_a101' AS table_name, count(*) AS rows_written FROM erp_loc_a101
UNION ALL
SELECT 'bronze' AS layer, 'erp_px_cat_g1v2' AS table_name, count(*) AS rows_written FROM erp_px_cat_g1v2
UNION ALL
SELECT 'silver' AS layer, 'silver_customers' AS table_name, count(*) AS rows_written FROM silver_customers
UNION ALL
SELECT 'silver' AS layer, 'silver_products' AS table_name, count(*) AS rows_written FROM silver_products
UNION ALL
SELECT 'silver' AS layer, 'silver_sales' AS table_name, count(*) AS rows_written FROM silver_sales
UNION ALL
SELECT 'silver' AS layer, 'silver_demographics' AS table_name, count(*) AS rows_written FROM silver_demographics
UNION ALL
SELECT 'silver' AS layer, 'silver_locations' AS table_name, count(*) AS rows_written FROM silver_locations
UNION ALL
SELECT 'silver' AS layer, 'silver_categories' AS table_name, count(*) AS rows_written FROM silver_categories
UNION ALL
SELECT 'gold' AS layer, 'dim_customers' AS table_name, count(*) AS rows_written FROM dim_customers
UNION ALL
SELECT 'gold' AS layer, 'dim_products' AS table_name, count(*) AS rows_written FROM dim_products
UNION ALL
SELECT 'gold' AS layer, 'fact_sales' AS table_name, count(*) AS rows_written FROM fact_sales
UNION ALL
SELECT 'silver', 'silver_quality_report', CAST(21 AS BIGINT)
UNION ALL
SELECT 'gold', 'gold_quality_report', CAST(6 AS BIGINT)
