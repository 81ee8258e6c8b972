-- uses: order_lines
SELECT * EXCLUDE (extract_date, raw) FROM order_lines WHERE extract_date IS NULL
