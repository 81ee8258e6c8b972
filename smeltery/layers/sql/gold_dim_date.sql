-- uses: silver_sales
WITH days AS (
    SELECT unnest(generate_series(min(used), max(used), INTERVAL 1 DAY))::DATE AS d
    FROM (SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS used FROM silver_sales)
    WHERE used BETWEEN DATE '1900-01-01' AND DATE '2050-01-01'
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_key, d AS calendar_date,
       year(d)::INTEGER AS calendar_year, quarter(d)::INTEGER AS calendar_quarter,
       month(d)::INTEGER AS calendar_month, day(d)::INTEGER AS day_of_month,
       isodow(d)::INTEGER AS iso_weekday
FROM days
