SELECT c.cust_id, c.cst_key, c.cst_firstname, c.cst_lastname, c.cst_marital_status, c.cst_gndr, c.cst_create_date,
  (SELECT count(*) FROM erp_cust_az12 d
    WHERE (CASE WHEN starts_with(d.cid, 'NAS') THEN substring(d.cid, 4) ELSE d.cid END) = c.cst_key) AS demographic_rows,
  (SELECT count(*) FROM erp_loc_a101 l WHERE replace(l.cid, '-', '') = c.cst_key) AS location_rows,
  (SELECT count(*) FROM crm_sales_details s WHERE s.sls_cust_id = c.cust_id) AS sales_lines
FROM crm_cust_info c
WHERE c.cust_id IN (
  SELECT cust_id FROM crm_cust_info WHERE cust_id IS NOT NULL GROUP BY cust_id HAVING count(*) > 1)
