-- uses: silver_customers, silver_demographics, silver_locations, silver_products, silver_sales
-- uses: gold_dim_customer, gold_dim_product
WITH current_products AS (FROM silver_products WHERE prd_end_dt IS NULL),
sources(link, key) AS (
    SELECT unnest(['customer_demographics', 'customer_location']), cst_key FROM silver_customers
    UNION ALL SELECT 'product_category', cat_id FROM current_products
    UNION ALL SELECT 'sales_customer', sls_cust_id::VARCHAR FROM silver_sales
    UNION ALL SELECT 'sales_product', sls_prd_key FROM silver_sales
),
targets(link, key) AS (
    SELECT 'customer_demographics', cid FROM silver_demographics
    UNION ALL SELECT 'customer_location', cid FROM silver_locations
    UNION ALL SELECT 'product_category', id FROM erp_px_cat_g1v2
    UNION ALL SELECT 'sales_customer', customer_id::VARCHAR FROM gold_dim_customer
    UNION ALL SELECT 'sales_product', product_number FROM gold_dim_product
)
SELECT link,
       CASE WHEN key IS NULL THEN 'missing'
            WHEN matches IS NULL THEN 'unmatched'
            WHEN len(matches) > 1 THEN 'ambiguous'
            WHEN matches = [key] THEN 'exact'
            ELSE 'loose' END AS outcome,
       count(*) AS row_count
FROM (SELECT *, upper(rtrim(key, ' ')) AS form FROM sources)
LEFT JOIN (SELECT link, upper(rtrim(key, ' ')) AS form, list(key) AS matches
           FROM targets GROUP BY ALL) USING (link, form)
GROUP BY ALL
