-- uses: star_sales
WITH aged AS (
    SELECT *, coalesce(sales_amount, 0) AS amount, coalesce(product_line, 'Unknown') AS line,
           year(order_date) - year(birthdate)
               - (strftime(order_date, '%m%d') < strftime(birthdate, '%m%d'))::INTEGER AS age
    FROM star_sales
    WHERE customer_key IS NOT NULL
)
SELECT if(order_date >= birthdate, age // 10 * 10, NULL)::INTEGER AS age_decade,
       gender, marital_status,
       count(DISTINCT customer_key) AS customer_count,
       sum(amount)::BIGINT AS revenue,
       sum(if(line = 'Mountain', amount, 0))::BIGINT AS mountain_revenue,
       sum(if(line = 'Road', amount, 0))::BIGINT AS road_revenue,
       sum(if(line = 'Touring', amount, 0))::BIGINT AS touring_revenue,
       sum(if(line = 'Other Sales', amount, 0))::BIGINT AS other_revenue,
       sum(if(line = 'Unknown', amount, 0))::BIGINT AS unknown_revenue
FROM aged
GROUP BY ALL
