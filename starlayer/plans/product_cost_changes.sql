SELECT prd_id, cat_id, product_number, start_date, previous_cost, cost, cost - previous_cost AS change
FROM (
  SELECT prd_id, cat_id, prd_key AS product_number, prd_start_dt AS start_date, coalesce(prd_cost, 0) AS cost,
    lag(coalesce(prd_cost, 0)) OVER (PARTITION BY prd_key, cat_id ORDER BY prd_start_dt, prd_id) AS previous_cost,
    row_number() OVER (PARTITION BY prd_key, cat_id ORDER BY prd_start_dt, prd_id) AS version
  FROM silver_products
) AS v
WHERE version > 1
