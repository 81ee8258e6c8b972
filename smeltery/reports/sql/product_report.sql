-- uses: gold_fact_sales, gold_dim_product
WITH products AS (
    SELECT product_key, product_number, trim(category, ' ') AS category,
           count(DISTINCT order_number) AS order_count,
           count(DISTINCT customer_key) AS customer_count,
           coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
           coalesce(sum(sales_amount - quantity::BIGINT * product_cost), 0)::BIGINT AS margin,
           min(order_date) AS first_sale, max(order_date) AS last_sale
    FROM gold_dim_product
    LEFT JOIN gold_fact_sales USING (product_key)
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY category), 0) AS category_share
FROM products
