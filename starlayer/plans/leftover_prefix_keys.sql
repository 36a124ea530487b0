SELECT 'silver_demographics' AS table_name, cid, count(*) AS row_count FROM silver_demographics
WHERE upper(cid) LIKE '%NAS%' OR NOT starts_with(cid, 'AW') GROUP BY cid
UNION ALL
SELECT 'silver_locations', cid, count(*) FROM silver_locations
WHERE cid LIKE '%-%' OR NOT starts_with(cid, 'AW') GROUP BY cid
