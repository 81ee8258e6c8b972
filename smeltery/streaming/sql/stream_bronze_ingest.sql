-- uses: judged_lines
SELECT file_name, source_name,
       count(line_no) - count(reason) AS loaded_rows, count(reason) AS rejected_rows
FROM (SELECT DISTINCT file_name, source_name FROM extract_lines)
LEFT JOIN judged_lines USING (file_name, source_name)
WHERE source_name IN ('cust_info', 'prd_info', 'sales_details',
                      'cust_az12', 'loc_a101', 'px_cat_g1v2')
GROUP BY ALL
