-- uses: gold_fact_sales, dq_dimension_fanout
WITH counted(check_name, violations) AS (
    SELECT 'customer_key_unique', count(*) - count(DISTINCT customer_key) FROM gold_dim_customer
    UNION ALL SELECT 'product_key_unique', count(*) - count(DISTINCT product_key)
              FROM gold_dim_product
    UNION ALL SELECT 'customer_fanout', count(*)
              FROM dq_dimension_fanout WHERE dimension = 'customer'
    UNION ALL SELECT 'product_fanout', count(*)
              FROM dq_dimension_fanout WHERE dimension = 'product'
    UNION ALL SELECT 'product_has_category', count(*) - count(category) FROM gold_dim_product
    UNION ALL SELECT 'sale_has_customer', count(*) - count(customer_key) FROM gold_fact_sales
    UNION ALL SELECT 'sale_has_product', count(*) - count(product_key) FROM gold_fact_sales
    UNION ALL SELECT 'customer_key_exists', count(DISTINCT customer_key)
              FROM gold_fact_sales ANTI JOIN gold_dim_customer USING (customer_key)
    UNION ALL SELECT 'product_key_exists', count(DISTINCT product_key)
              FROM gold_fact_sales ANTI JOIN gold_dim_product USING (product_key)
)
SELECT *, violations = 0 AS passed FROM counted
