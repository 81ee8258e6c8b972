-- uses: star_sales
WITH groups AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, country, count(*) AS line_count,
           count(*) FILTER (days >= 0) AS n,
           list(days ORDER BY days) FILTER (days >= 0) AS lead_times,
           avg((ship_date > due_date)::INTEGER) FILTER (days >= 0) AS late_share
    FROM (SELECT *, (ship_date - order_date)::INTEGER AS days FROM star_sales)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_month, country, line_count, n AS shipped_count,
       lead_times[(n + 1) // 2] AS median_days, lead_times[(9 * n + 9) // 10] AS p90_days,
       late_share
FROM groups
