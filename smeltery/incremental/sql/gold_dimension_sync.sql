-- uses: gold_dim_customer, merge_customers, silver_demographics, silver_locations
-- uses: product_dimensions
WITH merged_customers(customer_id, customer_number, first_name, last_name, country, marital_status,
                      gender, birthdate, create_date) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
           coalesce(nullif(cst_gndr, 'Unknown'), gen, 'Unknown'), bdate, cst_create_date
    FROM (SELECT *, upper(rtrim(cst_key, ' ')) AS number FROM merge_customers)
    LEFT JOIN (SELECT upper(rtrim(cid, ' ')) AS number, bdate, gen FROM silver_demographics)
        USING (number)
    LEFT JOIN (SELECT upper(rtrim(cid, ' ')) AS number, cntry FROM silver_locations) USING (number)
),
states AS (
    SELECT 'customer' AS dimension, 'loaded' AS state, customer_key AS key, * EXCLUDE (customer_key)
    FROM gold_dim_customer
    UNION ALL BY NAME
    SELECT 'customer' AS dimension, 'merged' AS state, *,
           row_number() OVER (ORDER BY customer_id, country NULLS FIRST, birthdate NULLS FIRST, gender)
               AS key
    FROM merged_customers
    UNION ALL BY NAME
    SELECT 'product' AS dimension, product_key AS key, * EXCLUDE (product_key) FROM product_dimensions
),
placed AS (
    SELECT dimension, state, key, struct_pack(*COLUMNS(* EXCLUDE (dimension, state, key))) AS content,
           coalesce(customer_id::VARCHAR, upper(rtrim(product_number, ' ')), ' ') AS member,
           row_number() OVER (PARTITION BY dimension, state, member ORDER BY key) AS place
    FROM states
),
paired AS (
    SELECT dimension, was.key AS old_key, now.key AS new_key,
           coalesce(now.content, was.content) AS content,
           CASE WHEN was.key IS NULL THEN 'inserted'
                WHEN now.key IS NULL THEN 'retired'
                WHEN was.content IS DISTINCT FROM now.content THEN 'updated'
                ELSE 'kept' END AS outcome
    FROM (FROM placed WHERE state = 'loaded') AS was
    FULL JOIN (FROM placed WHERE state = 'merged') AS now USING (dimension, member, place)
)
SELECT dimension,
       coalesce(old_key, coalesce(max(old_key) OVER (PARTITION BY dimension), 0)
                         + row_number() OVER (PARTITION BY dimension, outcome ORDER BY new_key))
           AS surrogate_key,
       outcome, unnest(content)
FROM paired
