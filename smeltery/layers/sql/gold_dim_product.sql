-- uses: product_dimensions
SELECT * EXCLUDE (state) FROM product_dimensions WHERE state = 'loaded'
