-- uses: gold_fact_sales
WITH earners AS (
    SELECT product_key, sum(sales_amount)::BIGINT AS revenue
    FROM gold_fact_sales
    WHERE product_key IS NOT NULL
    GROUP BY product_key
    HAVING revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER ranking AS sales_rank, sum(revenue) OVER ranking AS so_far,
           sum(revenue) OVER () AS overall
    FROM earners
    WINDOW ranking AS (ORDER BY revenue DESC, product_key)
)
SELECT product_key, revenue, sales_rank, so_far / overall AS cumulative_share,
       CASE WHEN (so_far - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (so_far - revenue) * 100 < overall * 95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
