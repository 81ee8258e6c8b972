-- uses: order_lines
SELECT extract_date, count(*) AS line_count,
       count(*) FILTER (sls_order_dt IS NULL OR sls_ship_dt IS NULL OR sls_due_dt IS NULL)
           AS bad_date_lines,
       count(*) FILTER (sls_sales IS DISTINCT FROM raw.sls_sales
                        OR sls_price IS DISTINCT FROM raw.sls_price) AS repaired_lines,
       count(*) - count(cst_id) AS unknown_customer_lines,
       count(*) FILTER (sls_order_dt < extract_date - 7) AS late_lines
FROM order_lines
LEFT JOIN (SELECT DISTINCT cst_id FROM crm_cust_info) ON cst_id = sls_cust_id
WHERE extract_date IS NOT NULL
GROUP BY extract_date
