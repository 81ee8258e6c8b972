-- uses: star_sales
SELECT grouping(order_year, country, category)::INTEGER AS rollup_level,
       order_year, country, category,
       count(*) AS line_count, coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS customer_count
FROM (
    SELECT * REPLACE (trim(category, ' ') AS category), year(order_date)::INTEGER AS order_year
    FROM star_sales
)
GROUP BY CUBE (order_year, country, category)
HAVING count(*) > 0
