-- uses: order_lines
SELECT sls_order_dt AS order_date, count(*) AS line_count,
       coalesce(sum(sls_quantity), 0)::BIGINT AS units,
       coalesce(sum(sls_sales), 0)::BIGINT AS revenue
FROM (SELECT DISTINCT * FROM order_lines WHERE extract_date IS NULL)
GROUP BY order_date
