-- uses: order_lines
SELECT * EXCLUDE (raw)
FROM order_lines
WHERE sls_ord_num IS NOT NULL OR extract_date IS NULL
QUALIFY extract_date IS NOT DISTINCT FROM max(extract_date) OVER (PARTITION BY sls_ord_num)
