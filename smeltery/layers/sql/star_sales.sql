-- uses: silver_sales, gold_dim_customer, gold_dim_product
-- Every row of the fact with all attributes of its customer and its product.
SELECT * EXCLUDE (sold_product, buyer)
FROM silver_sales AS line(order_number, sold_product, buyer, order_date, ship_date, due_date,
                          sales_amount, quantity, price)
LEFT JOIN gold_dim_product ON upper(rtrim(product_number, ' ')) = upper(rtrim(sold_product, ' '))
LEFT JOIN gold_dim_customer ON customer_id = buyer
