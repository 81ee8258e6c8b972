-- uses: star_sales, gold_fact_sales, gold_dim_customer
WITH totals AS (
    SELECT customer_key, customer_id,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT product_key) AS product_count,
           coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
           min(order_date) AS first_order, max(order_date) AS last_order
    FROM gold_dim_customer
    LEFT JOIN gold_fact_sales USING (customer_key)
    GROUP BY ALL
),
gaps AS (
    SELECT customer_key,
           order_date - lag(order_date) OVER (PARTITION BY customer_key ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_key, order_date FROM star_sales)
),
pauses AS (SELECT customer_key, max(gap)::INTEGER AS longest_gap_days FROM gaps GROUP BY ALL),
favourites AS (
    SELECT customer_key, trim(category, ' ') AS top_category
    FROM star_sales
    WHERE category IS NOT NULL
    GROUP BY customer_key, top_category
    QUALIFY row_number() OVER (
        PARTITION BY customer_key ORDER BY coalesce(sum(sales_amount), 0) DESC, top_category
    ) = 1
)
FROM totals LEFT JOIN pauses USING (customer_key) LEFT JOIN favourites USING (customer_key)
