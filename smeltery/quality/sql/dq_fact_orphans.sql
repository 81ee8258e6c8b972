-- uses: silver_sales, silver_customers, silver_products
SELECT *
FROM (
    SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_sales,
           NOT EXISTS (FROM silver_customers WHERE cst_id = sls_cust_id) AS no_customer,
           NOT EXISTS (FROM silver_products
                       WHERE prd_end_dt IS NULL
                         AND upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
           ) AS no_product
    FROM silver_sales
)
WHERE no_customer OR no_product
