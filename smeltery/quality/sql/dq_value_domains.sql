-- uses: silver_customers, silver_products, silver_demographics, silver_locations, silver_categories
WITH coded(column_name, spelling, allowed) AS (
    SELECT 'cst_marital_status', cst_marital_status, ['single', 'married', 'unknown']
    FROM silver_customers
    UNION ALL SELECT 'prd_line', prd_line, ['mountain', 'road', 'other sales', 'touring', 'unknown']
    FROM silver_products
    UNION ALL SELECT 'gen', gen, ['female', 'male', 'unknown']
    FROM silver_demographics
    UNION ALL SELECT 'cntry', cntry,
        ['germany', 'united states', 'united kingdom', 'france', 'canada', 'australia', 'unknown']
    FROM silver_locations
    UNION ALL SELECT 'maintenance', maintenance, ['yes', 'no']
    FROM silver_categories
)
SELECT column_name, min(spelling) AS text_value, count(*) AS row_count,
       bool_or(list_contains(allowed, lower(rtrim(spelling, ' ')))) IS TRUE AS expected
FROM coded
GROUP BY column_name, upper(rtrim(spelling, ' '))
ORDER BY ALL NULLS FIRST
