-- uses: silver_sales, merge_sales_orders
WITH totals AS (
    SELECT state, date_trunc('month', sls_order_dt)::DATE AS order_month,
           upper(rtrim(sls_prd_key, ' ')) AS product_number,
           count(*) AS line_count,
           coalesce(sum(sls_quantity), 0)::BIGINT AS units,
           coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM (SELECT 1 AS state, * FROM silver_sales
          UNION ALL BY NAME
          SELECT 2 AS state, * FROM merge_sales_orders)
    WHERE sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (state),
       [line_count, units, revenue] IS DISTINCT FROM lag([line_count, units, revenue]) OVER (
           PARTITION BY order_month, product_number ORDER BY state
       ) AS restated
FROM totals
QUALIFY state = 2
