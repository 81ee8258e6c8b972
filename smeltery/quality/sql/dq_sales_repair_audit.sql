-- uses: order_lines
WITH loaded AS (FROM order_lines WHERE extract_date IS NULL),
days(column_name, code, cleaned) AS (
    SELECT 'sls_order_dt', raw.sls_order_dt, sls_order_dt FROM loaded
    UNION ALL SELECT 'sls_ship_dt', raw.sls_ship_dt, sls_ship_dt FROM loaded
    UNION ALL SELECT 'sls_due_dt', raw.sls_due_dt, sls_due_dt FROM loaded
),
money(column_name, stated, cleaned) AS (
    SELECT 'sls_sales', raw.sls_sales, sls_sales FROM loaded
    UNION ALL SELECT 'sls_price', raw.sls_price, sls_price FROM loaded
)
SELECT column_name, if(code = 0, 'zero', 'invalid') AS fault, count(*) AS changed_lines,
       count(*) AS nulled_lines, NULL::BIGINT AS net_change
FROM days
WHERE code IS NOT NULL AND cleaned IS NULL
GROUP BY ALL
UNION ALL
SELECT column_name,
       CASE WHEN stated IS NULL THEN 'missing'
            WHEN stated <= 0 THEN 'not_positive'
            ELSE 'mismatch' END,
       count(*), count(*) - count(cleaned), sum(coalesce(cleaned, 0) - coalesce(stated, 0))::BIGINT
FROM money
WHERE stated IS DISTINCT FROM cleaned
GROUP BY ALL
