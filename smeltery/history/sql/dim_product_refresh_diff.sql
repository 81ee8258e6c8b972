-- uses: product_dimensions
WITH sides AS (
    SELECT state, upper(rtrim(product_number, ' ')) AS number, product_key, product_cost,
           struct_pack(product_id, product_name, category_id, category, subcategory, maintenance,
                       product_cost, product_line, start_date) AS attributes
    FROM product_dimensions
    WHERE product_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY state, number ORDER BY product_key) = 1
)
SELECT number AS product_number,
       CASE WHEN was.state IS NULL THEN 'added'
            WHEN now.state IS NULL THEN 'removed'
            WHEN was.attributes IS DISTINCT FROM now.attributes THEN 'changed'
            WHEN was.product_key <> now.product_key THEN 'rekeyed' END AS change_type,
       was.product_key AS old_key, now.product_key AS new_key,
       was.product_cost AS old_cost, now.product_cost AS new_cost
FROM (FROM sides WHERE state = 'loaded') AS was
FULL JOIN (FROM sides WHERE state = 'merged') AS now USING (number)
WHERE change_type IS NOT NULL
