-- uses: basket_items
WITH RECURSIVE occurrences(basket, products) AS (
    SELECT DISTINCT basket, []::VARCHAR[] FROM basket_items
    UNION ALL
    SELECT basket, list_append(products, product) AS grown
    FROM occurrences JOIN basket_items USING (basket)
    WHERE coalesce(product > products[-1], true)
    QUALIFY count(*) OVER (PARTITION BY grown)
        >= (SELECT greatest(5, count(DISTINCT basket) / 1000) FROM basket_items)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS order_count
FROM occurrences
WHERE len(products) > 1
GROUP BY products
