-- uses: silver_customers, silver_demographics, silver_locations
WITH erp(cid, attribute, claim) AS (
    SELECT cid, 'gender', gen FROM silver_demographics
    UNION ALL SELECT cid, 'birthdate', bdate::VARCHAR FROM silver_demographics
    UNION ALL SELECT cid, 'country', cntry FROM silver_locations
),
claims(customer_id, attribute, claim) AS (
    SELECT cst_id, 'gender', cst_gndr FROM silver_customers
    UNION ALL
    SELECT cst_id, attribute, claim
    FROM silver_customers JOIN erp ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
)
SELECT customer_id, attribute, list(DISTINCT claim ORDER BY claim) AS candidates
FROM claims
WHERE claim <> 'Unknown'
GROUP BY ALL
HAVING count(DISTINCT claim) > 1
