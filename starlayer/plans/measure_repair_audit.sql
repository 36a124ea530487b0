SELECT raw_sales, quantity, raw_price, new_sales, new_price, count(*) AS lines
FROM (
  SELECT sls_sales AS raw_sales, sls_quantity AS quantity, sls_price AS raw_price,
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0
        OR (sls_quantity IS NOT NULL AND sls_price IS NOT NULL
            AND CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)))
      THEN CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
      ELSE CAST(sls_sales AS BIGINT) END AS new_sales,
    CASE WHEN sls_price IS NULL OR sls_price <= 0
      THEN CASE WHEN sls_quantity <> 0 THEN CAST(CAST(sls_sales AS BIGINT) // CAST(sls_quantity AS BIGINT) AS INTEGER) END
      ELSE sls_price END AS new_price
  FROM crm_sales_details
) AS r
WHERE raw_sales IS DISTINCT FROM new_sales OR raw_price IS DISTINCT FROM new_price
GROUP BY raw_sales, quantity, raw_price, new_sales, new_price
