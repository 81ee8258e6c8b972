SELECT prd_id, count(*) AS row_count FROM crm_prd_info GROUP BY ALL HAVING count(prd_id) <> 1
