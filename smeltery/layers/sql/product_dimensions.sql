-- uses: product_versions
-- The product dimension of each state of the product versions.
WITH profiles(state, product_id, product_number, product_name, category_id, category, subcategory,
              maintenance, product_cost, product_line, start_date) AS (
    SELECT state, prd_id, prd_key, prd_nm, cat_id, cat, subcat, maintenance, prd_cost, prd_line,
           prd_start_dt
    FROM (FROM product_versions WHERE prd_end_dt IS NULL)
    LEFT JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
)
SELECT row_number() OVER (
           PARTITION BY state
           ORDER BY start_date NULLS FIRST, product_id NULLS FIRST, product_number NULLS FIRST,
                    product_name NULLS FIRST, category_id NULLS FIRST, category NULLS FIRST,
                    subcategory NULLS FIRST, maintenance NULLS FIRST, product_cost, product_line
       ) AS product_key,
       *
FROM profiles
