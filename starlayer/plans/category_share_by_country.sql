SELECT country, category, sales_amount,
  CASE WHEN sum(sales_amount) OVER (PARTITION BY country) <> 0
    THEN CAST(sales_amount AS DOUBLE) / CAST(sum(sales_amount) OVER (PARTITION BY country) AS DOUBLE) END AS country_share
FROM (SELECT country, category, CAST(sum(sales_amount) AS BIGINT) AS sales_amount FROM sales_star GROUP BY country, category) AS g
