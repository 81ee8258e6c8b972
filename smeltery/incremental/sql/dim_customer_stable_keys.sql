-- uses: customer_records
SELECT row_number() OVER (ORDER BY first_extract NULLS FIRST, customer_id) AS customer_key, *
FROM (
    SELECT cst_id AS customer_id,
           first(extract_date ORDER BY extract_date NULLS FIRST) AS first_extract
    FROM customer_records
    GROUP BY cst_id
)
