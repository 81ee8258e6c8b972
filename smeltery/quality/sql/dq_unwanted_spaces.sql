-- uses: silver_customers, silver_products, silver_categories
WITH texts(column_name, text_value) AS (
    SELECT 'cst_key', cst_key FROM silver_customers
    UNION ALL SELECT 'prd_nm', prd_nm FROM silver_products
    UNION ALL SELECT 'cat', cat FROM silver_categories
    UNION ALL SELECT 'subcat', subcat FROM silver_categories
    UNION ALL SELECT 'maintenance', maintenance FROM silver_categories
)
SELECT column_name, text_value, count(*) AS row_count, text_value LIKE ' %' AS has_leading
FROM texts
WHERE regexp_matches(text_value, '^ | $')
GROUP BY column_name, text_value
