SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines,
  CAST(sum(sls_sales) AS BIGINT) AS sales_amount
FROM silver_sales GROUP BY 1
