-- uses: silver_products
SELECT upper(rtrim(cat_id, ' ')) AS category_id, count(*) AS version_count,
       count(*) - count(prd_end_dt) AS current_count
FROM silver_products
ANTI JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
GROUP BY ALL
