SELECT sls_ord_num, sls_prd_key, sls_cust_id FROM crm_sales_details
WHERE sls_cust_id NOT IN (SELECT cust_id FROM crm_cust_info)
