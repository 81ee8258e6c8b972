-- uses: silver_sales
WITH visits AS (
    SELECT DISTINCT sls_cust_id AS buyer, sls_order_dt AS day,
           sls_order_dt = min(sls_order_dt) OVER (PARTITION BY sls_cust_id) AS is_first
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
),
days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM visits
)
SELECT calendar_date,
       count(DISTINCT buyer) FILTER (calendar_date - day < 1) AS active_1,
       count(DISTINCT buyer) FILTER (calendar_date - day < 7) AS active_7,
       count(DISTINCT buyer) FILTER (calendar_date - day < 28) AS active_28,
       count(DISTINCT buyer) AS active_365,
       count(*) FILTER (is_first AND calendar_date = day) AS new_customers
FROM days
LEFT JOIN visits ON day BETWEEN calendar_date - 364 AND calendar_date
GROUP BY calendar_date
