-- uses: gold_fact_sales
FROM gold_fact_sales
