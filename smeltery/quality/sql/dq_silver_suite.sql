-- uses: dq_customer_pk, dq_product_pk, dq_product_cost, dq_product_interval, dq_sales_date_order
-- uses: dq_sales_amounts, dq_birthdate_range, silver_categories
WITH counted(check_name, violations) AS (
    SELECT 'customer_pk', count(*) FROM dq_customer_pk WHERE layer = 'silver'
    UNION ALL SELECT 'product_pk', count(*) FROM dq_product_pk
    UNION ALL SELECT 'customer_key_spaces', count(*) FROM silver_customers
              WHERE regexp_matches(cst_key, '^ | $')
    UNION ALL SELECT 'product_name_spaces', count(*) FROM silver_products
              WHERE regexp_matches(prd_nm, '^ | $')
    UNION ALL SELECT 'category_spaces', count(*) FROM silver_categories
              WHERE list_bool_or([regexp_matches(t, '^ | $') FOR t IN [cat, subcat, maintenance]])
    UNION ALL SELECT 'product_cost', count(*) FROM dq_product_cost
    UNION ALL SELECT 'product_interval', count(*) FROM dq_product_interval
    UNION ALL SELECT 'due_date_code', count(*) FROM crm_sales_details
              WHERE sls_due_dt NOT BETWEEN 19000101 AND 20500101
    UNION ALL SELECT 'sales_date_order', count(*) FROM dq_sales_date_order
    UNION ALL SELECT 'sales_amounts', count(*) FROM dq_sales_amounts
    UNION ALL SELECT 'birthdate_range', count(*) FROM dq_birthdate_range
)
SELECT *, violations = 0 AS passed FROM counted
