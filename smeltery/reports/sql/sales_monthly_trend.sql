-- uses: silver_sales
WITH months AS (
    SELECT unnest(generate_series(date_trunc('month', min(sls_order_dt)), max(sls_order_dt),
                                  INTERVAL 1 MONTH))::DATE AS order_month
    FROM silver_sales
),
monthly AS (
    SELECT order_month,
           count(DISTINCT sls_ord_num) AS order_count,
           count(DISTINCT sls_cust_id) AS customer_count,
           coalesce(sum(sls_quantity), 0)::BIGINT AS units,
           coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM months
    LEFT JOIN silver_sales ON date_trunc('month', sls_order_dt) = order_month
    GROUP BY order_month
)
SELECT *,
       (SELECT sum(revenue)::BIGINT FROM monthly
        WHERE order_month BETWEEN date_trunc('year', m.order_month) AND m.order_month
       ) AS ytd_revenue,
       (SELECT avg(revenue) FROM monthly
        WHERE datediff('month', order_month, m.order_month) BETWEEN 0 AND 2) AS moving_average,
       revenue / (SELECT nullif(revenue, 0) FROM monthly
                  WHERE datediff('month', order_month, m.order_month) = 12) AS year_ratio
FROM monthly AS m
