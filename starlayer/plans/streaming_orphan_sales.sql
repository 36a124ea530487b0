SELECT sls_ord_num, sls_prd_key, sls_cust_id,
  CASE WHEN no_product AND no_customer THEN 'both' WHEN no_product THEN 'product' ELSE 'customer' END AS problem
FROM (
  SELECT s.*,
    NOT EXISTS (SELECT 1 FROM crm_prd_info p WHERE substring(p.prd_key, 7) = s.sls_prd_key) AS no_product,
    (s.sls_cust_id IS NULL OR NOT EXISTS (SELECT 1 FROM crm_cust_info c WHERE c.cust_id = s.sls_cust_id)) AS no_customer
  FROM crm_sales_details s
) AS x
WHERE no_product OR no_customer
