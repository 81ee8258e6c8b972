-- uses: silver_sales, dim_customer_stable_keys
SELECT sls_ord_num AS order_number, sls_cust_id AS customer_id, sls_order_dt AS order_date,
       sls_sales AS sales_amount, customer_key, first_extract AS resolved_on
FROM silver_sales
ANTI JOIN crm_cust_info ON cst_id = sls_cust_id
LEFT JOIN dim_customer_stable_keys AS given ON given.customer_id = sls_cust_id
WHERE sls_cust_id IS NOT NULL
