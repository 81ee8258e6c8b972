-- uses: silver_customers, silver_demographics, silver_locations
WITH profiles(customer_id, customer_number, first_name, last_name, country, marital_status, gender,
              birthdate, create_date) AS (
    SELECT cst_id, cst_key, cst_firstname, cst_lastname, cntry, cst_marital_status,
           coalesce(nullif(cst_gndr, 'Unknown'), gen, 'Unknown'), bdate, cst_create_date
    FROM (SELECT *, upper(rtrim(cst_key, ' ')) AS number FROM silver_customers)
    LEFT JOIN (SELECT upper(rtrim(cid, ' ')) AS number, bdate, gen FROM silver_demographics)
        USING (number)
    LEFT JOIN (SELECT upper(rtrim(cid, ' ')) AS number, cntry FROM silver_locations)
        USING (number)
)
SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, birthdate NULLS FIRST, gender)
           AS customer_key,
       *
FROM profiles
