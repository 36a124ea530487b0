WITH RECURSIVE crm AS (
  SELECT replace(CASE WHEN starts_with(upper(trim(cst_key)), 'NAS') THEN substring(upper(trim(cst_key)), 4)
      ELSE upper(trim(cst_key)) END, '-', '') AS number,
    lower(trim(cst_firstname)) AS first, lower(trim(cst_lastname)) AS last
  FROM crm_cust_info),
erp AS (
  SELECT replace(CASE WHEN starts_with(upper(trim(cid)), 'NAS') THEN substring(upper(trim(cid)), 4)
      ELSE upper(trim(cid)) END, '-', '') AS number, bdate
  FROM erp_cust_az12),
loc AS (
  SELECT replace(CASE WHEN starts_with(upper(trim(cid)), 'NAS') THEN substring(upper(trim(cid)), 4)
      ELSE upper(trim(cid)) END, '-', '') AS number
  FROM erp_loc_a101),
nodes AS (
  SELECT number FROM crm UNION SELECT number FROM erp UNION SELECT number FROM loc),
profiles AS (
  SELECT DISTINCT crm.number, first, last, bdate FROM crm JOIN erp ON crm.number = erp.number
  WHERE first IS NOT NULL AND last IS NOT NULL AND bdate IS NOT NULL),
links AS (
  SELECT a.number AS src, b.number AS dst FROM profiles a JOIN profiles b
    ON a.first = b.first AND a.last = b.last AND a.bdate = b.bdate),
reach (src, dst) AS (
  SELECT number, number FROM nodes
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src),
groups AS (
  SELECT src AS customer_number, min(dst) AS group_id FROM reach GROUP BY src)
SELECT customer_number, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM groups
WHERE customer_number IS NOT NULL
