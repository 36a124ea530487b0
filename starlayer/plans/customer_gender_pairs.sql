SELECT crm_gender, erp_gender, gender, count(*) AS rows FROM customer_rows GROUP BY crm_gender, erp_gender, gender
