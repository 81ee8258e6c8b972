-- uses: star_sales
SELECT year(order_date)::INTEGER AS order_year, order_number, order_date, customer_number, country,
       gender, marital_status, product_number, product_name, category, subcategory, product_line,
       sales_amount, quantity
FROM star_sales
