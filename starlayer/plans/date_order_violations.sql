SELECT 'end_before_start' AS rule, CAST(prd_id AS VARCHAR) AS row_id, prd_start_dt AS first_date, prd_end_dt AS second_date
FROM silver_products WHERE prd_end_dt < prd_start_dt
UNION ALL
SELECT 'order_after_ship', sls_ord_num, sls_order_dt, sls_ship_dt FROM silver_sales WHERE sls_order_dt > sls_ship_dt
UNION ALL
SELECT 'order_after_due', sls_ord_num, sls_order_dt, sls_due_dt FROM silver_sales WHERE sls_order_dt > sls_due_dt
