-- uses: silver_demographics
SELECT bdate, count(*) AS row_count
FROM silver_demographics
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2025-12-31'
GROUP BY bdate
