-- uses: star_sales
WITH yearly AS (
    SELECT product_key, year(order_date)::INTEGER AS order_year,
           coalesce(sum(sales_amount), 0)::BIGINT AS revenue
    FROM star_sales
    WHERE product_key IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, avg(this.revenue) OVER (PARTITION BY this.product_key) AS average_revenue,
       earlier.revenue AS previous_revenue,
       ['Decrease', 'Same', 'Increase'][sign(this.revenue - earlier.revenue) + 2] AS trend
FROM yearly AS this
LEFT JOIN yearly AS earlier
    ON earlier.product_key = this.product_key AND earlier.order_year = this.order_year - 1
