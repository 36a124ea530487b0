SELECT cust_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
  CAST(rnk AS INTEGER) AS rank
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY cust_id
    ORDER BY cst_create_date DESC NULLS LAST, cst_key ASC NULLS FIRST, cst_firstname ASC NULLS FIRST,
             cst_lastname ASC NULLS FIRST, cst_marital_status ASC NULLS FIRST, cst_gndr ASC NULLS FIRST) AS rnk
  FROM crm_cust_info
) AS r
WHERE rnk > 1
