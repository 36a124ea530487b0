SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM crm_sales_details s
WHERE NOT EXISTS (SELECT 1 FROM crm_cust_info c WHERE c.cust_id = s.sls_cust_id)
