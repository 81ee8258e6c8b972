WITH judged AS (
    SELECT column_name, code,
           CASE WHEN code NOT BETWEEN 19000101 AND 20500101 THEN 'out_of_range'
                WHEN try_cast(format('{}-{}-{}', code // 10000, code // 100 % 100, code % 100)
                              AS DATE)
                     IS NULL THEN 'no_such_day' END AS problem
    FROM (UNPIVOT crm_sales_details ON sls_order_dt, sls_ship_dt, sls_due_dt
          INTO NAME column_name VALUE code)
)
SELECT column_name, nullif(code, 0) AS date_code, problem, count(*) AS line_count
FROM judged
WHERE problem IS NOT NULL
GROUP BY ALL
