-- uses: silver_sales, silver_demographics, silver_locations, gold_dim_customer, gold_fact_sales
WITH erased AS (
    SELECT cst_id, count(*) AS crm_rows
    FROM crm_cust_info
    ANTI JOIN (FROM silver_sales WHERE sls_order_dt >= '2023-01-01') ON sls_cust_id = cst_id
    WHERE cst_id IS NOT NULL
    GROUP BY cst_id
    HAVING coalesce(max(cst_create_date) < '2023-01-01', true)
),
held AS (SELECT DISTINCT cst_id, upper(rtrim(cst_key, ' ')) AS number FROM crm_cust_info),
own AS (FROM held ANTI JOIN (FROM held ANTI JOIN erased USING (cst_id)) USING (number))
SELECT cst_id AS customer_id, crm_rows,
       (SELECT count(*) FROM own JOIN silver_demographics ON upper(rtrim(cid, ' ')) = number
        WHERE own.cst_id = erased.cst_id) AS demographic_rows,
       (SELECT count(*) FROM own JOIN silver_locations ON upper(rtrim(cid, ' ')) = number
        WHERE own.cst_id = erased.cst_id) AS location_rows,
       (SELECT list(customer_key ORDER BY customer_key) FROM gold_dim_customer AS dimension
        WHERE dimension.customer_id = cst_id) AS customer_keys,
       (SELECT count(*) FROM gold_fact_sales JOIN gold_dim_customer AS dimension USING (customer_key)
        WHERE dimension.customer_id = cst_id) AS fact_rows
FROM erased
