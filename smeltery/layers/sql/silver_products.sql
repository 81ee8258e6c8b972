-- uses: product_versions
SELECT * EXCLUDE (state, extract_date) FROM product_versions WHERE state = 'loaded'
