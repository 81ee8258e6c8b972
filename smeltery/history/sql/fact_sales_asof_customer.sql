-- uses: silver_sales, dim_customer_history
SELECT sls_ord_num, sls_cust_id, sls_order_dt, sls_sales, version_no, cst_marital_status, cst_gndr
FROM silver_sales
LEFT JOIN dim_customer_history
    ON cst_id = sls_cust_id AND sls_order_dt BETWEEN valid_from AND coalesce(valid_to, 'infinity')
