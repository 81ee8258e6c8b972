-- uses: customer_records
SELECT * EXCLUDE (raw),
       CASE WHEN extract_date IS NULL THEN 'kept'
            WHEN bool_or(extract_date IS NULL) OVER (PARTITION BY cst_id) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM customer_records
QUALIFY row_number() OVER (
    PARTITION BY cst_id
    ORDER BY cst_create_date DESC NULLS LAST, extract_date DESC NULLS LAST, raw DESC
) = 1
