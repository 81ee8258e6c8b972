-- uses: merge_sales_orders, gold_dimension_sync
-- The merged lines with the keys of the dimensions as they are once they have followed silver.
WITH members AS (FROM gold_dimension_sync WHERE outcome <> 'retired')
SELECT sls_ord_num AS order_number, products.surrogate_key AS product_key,
       customers.surrogate_key AS customer_key, sls_order_dt AS order_date,
       sls_ship_dt AS ship_date, sls_due_dt AS due_date, sls_sales AS sales_amount,
       sls_quantity AS quantity, sls_price AS price
FROM merge_sales_orders
LEFT JOIN members AS products
    ON upper(rtrim(products.product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN members AS customers ON customers.customer_id = sls_cust_id
