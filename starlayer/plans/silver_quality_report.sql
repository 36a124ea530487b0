SELECT table_name, rule, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM (
  SELECT 'silver_customers' AS table_name, 'primary_key' AS rule, (SELECT count(*) FROM (SELECT cust_id FROM silver_customers GROUP BY cust_id HAVING count(*) > 1 OR cust_id IS NULL) AS d) AS violations
  UNION ALL SELECT 'silver_products' AS table_name, 'primary_key' AS rule, (SELECT count(*) FROM (SELECT prd_id FROM silver_products GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL) AS d) AS violations
  UNION ALL SELECT 'silver_demographics' AS table_name, 'primary_key' AS rule, (SELECT count(*) FROM (SELECT cid FROM silver_demographics GROUP BY cid HAVING count(*) > 1 OR cid IS NULL) AS d) AS violations
  UNION ALL SELECT 'silver_locations' AS table_name, 'primary_key' AS rule, (SELECT count(*) FROM (SELECT cid FROM silver_locations GROUP BY cid HAVING count(*) > 1 OR cid IS NULL) AS d) AS violations
  UNION ALL SELECT 'silver_categories' AS table_name, 'primary_key' AS rule, (SELECT count(*) FROM (SELECT id FROM silver_categories GROUP BY id HAVING count(*) > 1 OR id IS NULL) AS d) AS violations
  UNION ALL SELECT 'silver_customers', 'whitespace', count(*) FILTER (WHERE cst_key <> trim(cst_key) OR cst_firstname <> trim(cst_firstname) OR cst_lastname <> trim(cst_lastname) OR cst_marital_status <> trim(cst_marital_status) OR cst_gndr <> trim(cst_gndr)) FROM silver_customers
  UNION ALL SELECT 'silver_products', 'whitespace', count(*) FILTER (WHERE cat_id <> trim(cat_id) OR prd_key <> trim(prd_key) OR prd_nm <> trim(prd_nm) OR prd_line <> trim(prd_line)) FROM silver_products
  UNION ALL SELECT 'silver_sales', 'whitespace', count(*) FILTER (WHERE sls_ord_num <> trim(sls_ord_num) OR sls_prd_key <> trim(sls_prd_key)) FROM silver_sales
  UNION ALL SELECT 'silver_demographics', 'whitespace', count(*) FILTER (WHERE cid <> trim(cid) OR gen <> trim(gen)) FROM silver_demographics
  UNION ALL SELECT 'silver_locations', 'whitespace', count(*) FILTER (WHERE cid <> trim(cid) OR cntry <> trim(cntry)) FROM silver_locations
  UNION ALL SELECT 'silver_categories', 'whitespace', count(*) FILTER (WHERE id <> trim(id) OR cat <> trim(cat) OR subcat <> trim(subcat) OR maintenance <> trim(maintenance)) FROM silver_categories
  UNION ALL SELECT 'silver_products', 'cost', count(*) FILTER (WHERE prd_cost < 0 OR prd_cost IS NULL) FROM silver_products
  UNION ALL SELECT 'silver_products', 'date_order', count(*) FILTER (WHERE prd_end_dt < prd_start_dt) FROM silver_products
  UNION ALL SELECT 'silver_sales', 'date_order', count(*) FILTER (WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt) FROM silver_sales
  UNION ALL SELECT 'silver_sales', 'measures', count(*) FILTER (WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <> CAST(sls_quantity AS BIGINT) * sls_price OR sls_sales <= 0 OR sls_quantity <= 0 OR sls_price <= 0) FROM silver_sales
  UNION ALL SELECT 'silver_demographics', 'birthdate', count(*) FILTER (WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01') FROM silver_demographics
  UNION ALL SELECT 'silver_products', 'product_category', count(*) FROM silver_products c WHERE NOT EXISTS (SELECT 1 FROM silver_categories p WHERE p.id = c.cat_id)
  UNION ALL SELECT 'silver_sales', 'sale_product', count(*) FROM silver_sales c WHERE NOT EXISTS (SELECT 1 FROM silver_products p WHERE p.prd_key = c.sls_prd_key)
  UNION ALL SELECT 'silver_sales', 'sale_customer', count(*) FROM silver_sales c WHERE NOT EXISTS (SELECT 1 FROM silver_customers p WHERE p.cust_id = c.sls_cust_id)
  UNION ALL SELECT 'silver_demographics', 'demographics_customer', count(*) FROM silver_demographics c WHERE NOT EXISTS (SELECT 1 FROM silver_customers p WHERE p.cst_key = c.cid)
  UNION ALL SELECT 'silver_locations', 'location_customer', count(*) FROM silver_locations c WHERE NOT EXISTS (SELECT 1 FROM silver_customers p WHERE p.cst_key = c.cid)
) AS r
