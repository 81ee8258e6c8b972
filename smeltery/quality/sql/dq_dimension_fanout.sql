-- uses: gold_dim_customer, gold_dim_product, silver_sales
WITH held(dimension, business_key) AS (
    SELECT 'customer', customer_id::VARCHAR FROM gold_dim_customer
    UNION ALL SELECT 'product', upper(rtrim(product_number, ' ')) FROM gold_dim_product
),
sold(dimension, business_key, amount) AS (
    SELECT 'customer', sls_cust_id::VARCHAR, sls_sales FROM silver_sales
    UNION ALL SELECT 'product', upper(rtrim(sls_prd_key, ' ')), sls_sales FROM silver_sales
)
SELECT dimension, business_key, dimension_rows, count(sold.business_key) AS line_count,
       coalesce(sum(amount), 0)::BIGINT AS revenue
FROM (SELECT *, count(*) AS dimension_rows FROM held GROUP BY ALL HAVING count(business_key) > 1)
LEFT JOIN sold USING (dimension, business_key)
GROUP BY ALL
