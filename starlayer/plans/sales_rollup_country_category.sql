SELECT CASE grouping(country, category) WHEN 0 THEN 'country_category' WHEN 1 THEN 'country' ELSE 'total' END AS level,
  CASE WHEN grouping(country) = 0 THEN country END AS country,
  CASE WHEN grouping(category) = 0 THEN category END AS category,
  CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS sales_amount,
  CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
  count(*) AS lines
FROM sales_star
GROUP BY ROLLUP (country, category)
