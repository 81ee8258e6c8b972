-- uses: star_sales
SELECT order_number, product_key, customer_key, order_date, ship_date, due_date, sales_amount,
       quantity, price
FROM star_sales
