SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS chars, count(*) AS row_count
FROM (
  SELECT 'crm_cust_info' AS table_name, 'cst_key' AS column_name, cst_key AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_lastname' AS column_name, cst_lastname AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_marital_status' AS column_name, cst_marital_status AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value FROM crm_cust_info
  UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_key' AS column_name, prd_key AS value FROM crm_prd_info
  UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_nm' AS column_name, prd_nm AS value FROM crm_prd_info
  UNION ALL SELECT 'crm_prd_info' AS table_name, 'prd_line' AS column_name, prd_line AS value FROM crm_prd_info
  UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_ord_num' AS column_name, sls_ord_num AS value FROM crm_sales_details
  UNION ALL SELECT 'crm_sales_details' AS table_name, 'sls_prd_key' AS column_name, sls_prd_key AS value FROM crm_sales_details
  UNION ALL SELECT 'erp_cust_az12' AS table_name, 'cid' AS column_name, cid AS value FROM erp_cust_az12
  UNION ALL SELECT 'erp_cust_az12' AS table_name, 'gen' AS column_name, gen AS value FROM erp_cust_az12
  UNION ALL SELECT 'erp_loc_a101' AS table_name, 'cid' AS column_name, cid AS value FROM erp_loc_a101
  UNION ALL SELECT 'erp_loc_a101' AS table_name, 'cntry' AS column_name, cntry AS value FROM erp_loc_a101
  UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'id' AS column_name, id AS value FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'cat' AS column_name, cat AS value FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'subcat' AS column_name, subcat AS value FROM erp_px_cat_g1v2
  UNION ALL SELECT 'erp_px_cat_g1v2' AS table_name, 'maintenance' AS column_name, maintenance AS value FROM erp_px_cat_g1v2
) AS v
WHERE length(value) > 50
GROUP BY table_name, column_name, value
