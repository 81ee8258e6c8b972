-- uses: silver_customers, silver_demographics, silver_locations
WITH mentions(raw_key, crm, demographic, location) AS (
    SELECT cst_key, 1, NULL, NULL FROM silver_customers
    UNION ALL SELECT cid, NULL, 1, NULL FROM silver_demographics
    UNION ALL SELECT cid, NULL, NULL, 1 FROM silver_locations
)
SELECT upper(rtrim(raw_key, ' ')) AS customer_number, count(crm) AS crm_rows,
       count(demographic) AS demographic_rows, count(location) AS location_rows
FROM mentions
WHERE raw_key IS NOT NULL
GROUP BY ALL
HAVING [crm_rows, demographic_rows, location_rows] <> [1, 1, 1]
