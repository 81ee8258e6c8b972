WITH RECURSIVE held AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number
    FROM crm_cust_info
    WHERE cst_id IS NOT NULL
),
reach(customer_id, reached) AS (
    SELECT cst_id, cst_id FROM held
    UNION
    SELECT customer_id, other.cst_id
    FROM reach JOIN held AS own ON own.cst_id = reached JOIN held AS other USING (number)
)
SELECT customer_id, min(reached) AS master_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
