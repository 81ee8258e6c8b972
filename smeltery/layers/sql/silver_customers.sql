-- uses: customer_records
SELECT * EXCLUDE (extract_date, raw)
FROM customer_records
WHERE extract_date IS NULL
QUALIFY row_number() OVER (
    PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, raw DESC
) = 1
