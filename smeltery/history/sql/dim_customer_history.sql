-- uses: customer_records
WITH daily AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS said
    FROM customer_records
    WHERE extract_date IS NULL AND cst_create_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY raw DESC) = 1
),
changes AS (
    FROM daily
    QUALIFY said IS DISTINCT FROM lag(said) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id, (row_number() OVER in_order)::INTEGER AS version_no,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date AS valid_from, lead(cst_create_date) OVER in_order - 1 AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY cst_id ORDER BY cst_create_date)
