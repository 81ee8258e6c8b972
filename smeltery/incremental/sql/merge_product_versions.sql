-- uses: product_versions
SELECT * EXCLUDE (state) FROM product_versions WHERE state = 'merged'
