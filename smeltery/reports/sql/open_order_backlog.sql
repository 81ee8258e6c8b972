-- uses: silver_sales
WITH waiting AS (FROM silver_sales WHERE sls_ship_dt > sls_order_dt),
days AS (
    SELECT unnest(generate_series(min(sls_order_dt), DATE '2025-12-31', INTERVAL 1 DAY))::DATE
               AS calendar_date
    FROM waiting
)
SELECT calendar_date, count(sls_order_dt) AS open_lines,
       coalesce(sum(sls_sales), 0)::BIGINT AS open_amount,
       count(*) FILTER (sls_due_dt < calendar_date) AS overdue_lines
FROM days
LEFT JOIN waiting ON sls_order_dt <= calendar_date AND calendar_date < sls_ship_dt
GROUP BY calendar_date
