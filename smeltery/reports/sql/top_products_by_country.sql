-- uses: star_sales
WITH sold AS (
    SELECT country, year(order_date)::INTEGER AS order_year,
           product_key, product_number, product_name,
           coalesce(sum(sales_amount), 0)::BIGINT AS revenue,
           coalesce(sum(quantity), 0)::BIGINT AS units
    FROM star_sales
    WHERE country IS NOT NULL AND order_date IS NOT NULL AND product_key IS NOT NULL
    GROUP BY ALL
)
SELECT country, order_year, (row_number() OVER ranking)::INTEGER AS sales_rank,
       * EXCLUDE (country, order_year)
FROM sold
WINDOW ranking AS (PARTITION BY country, order_year ORDER BY revenue DESC, product_key)
QUALIFY sales_rank <= 10
