-- uses: silver_sales
WITH measures AS (
    SELECT sls_cust_id AS customer_id,
           (DATE '2025-12-31' - max(sls_order_dt))::INTEGER AS recency_days,
           count(DISTINCT sls_ord_num) AS frequency,
           coalesce(sum(sls_sales), 0)::BIGINT AS monetary,
           count(*) OVER () AS n
    FROM silver_sales
    WHERE sls_cust_id IS NOT NULL AND sls_order_dt <= DATE '2025-12-31'
    GROUP BY sls_cust_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // n)::INTEGER AS m_score
FROM measures
