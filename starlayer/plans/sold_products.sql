SELECT prd_id, cat_id, prd_key FROM silver_products p
WHERE EXISTS (SELECT 1 FROM crm_sales_details s WHERE s.sls_prd_key = p.prd_key)
