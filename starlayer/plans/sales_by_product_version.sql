SELECT p.prd_id, count(*) AS lines, CAST(sum(s.sls_sales) AS BIGINT) AS sales_amount
FROM silver_sales s LEFT JOIN silver_products p
  ON s.sls_prd_key = p.prd_key AND p.prd_start_dt <= s.sls_order_dt
  AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
GROUP BY p.prd_id
