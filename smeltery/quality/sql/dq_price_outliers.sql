-- uses: silver_sales
WITH priced AS (
    SELECT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_order_dt, sls_price,
           year(sls_order_dt) AS order_year
    FROM silver_sales
    WHERE sls_price > 0
),
usual AS (
    SELECT product_number, order_year,
           list(sls_price ORDER BY sls_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY product_number, order_year
    HAVING count(*) >= 5
)
SELECT sls_ord_num, product_number, sls_order_dt, sls_price, median_price
FROM priced JOIN usual USING (product_number, order_year)
WHERE sls_price > 5 * median_price OR 5 * sls_price < median_price
