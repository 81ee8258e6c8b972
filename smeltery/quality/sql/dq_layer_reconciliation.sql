-- uses: order_lines, gold_fact_sales
WITH cleaned AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS lines,
           sum(raw.sls_sales) AS raw_revenue, sum(sls_sales) AS revenue
    FROM order_lines WHERE extract_date IS NULL GROUP BY ALL
),
modelled AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
           sum(sales_amount) AS revenue
    FROM gold_fact_sales GROUP BY ALL
)
SELECT c.order_month, c.lines AS bronze_lines, c.lines AS silver_lines, m.lines AS gold_lines,
       coalesce(c.raw_revenue, 0)::BIGINT AS bronze_revenue,
       coalesce(c.revenue, 0)::BIGINT AS silver_revenue,
       coalesce(m.revenue, 0)::BIGINT AS gold_revenue
FROM cleaned AS c
JOIN modelled AS m ON c.order_month IS NOT DISTINCT FROM m.order_month
