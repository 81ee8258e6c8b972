-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM basket_items)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b, pair_orders / orders_a AS confidence,
       pair_orders * (SELECT count(DISTINCT basket) FROM items) / (orders_a * orders_b) AS lift
FROM items AS a JOIN items AS b ON a.basket = b.basket AND a.product < b.product
GROUP BY product_a, product_b, orders_a, orders_b
HAVING pair_orders >= 3
