-- uses: order_lines
SELECT raw.* EXCLUDE (extract_date)
FROM order_lines
WHERE extract_date IS NULL
  AND (length(raw.sls_order_dt::VARCHAR) = 8 AND sls_order_dt IS NULL
       OR length(raw.sls_ship_dt::VARCHAR) = 8 AND sls_ship_dt IS NULL
       OR length(raw.sls_due_dt::VARCHAR) = 8 AND sls_due_dt IS NULL)
