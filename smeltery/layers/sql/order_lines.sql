-- Every order line, cleaned, with its source row as `raw`. Lines of the full load have no
-- extract_date.
WITH lines AS (
    SELECT r AS raw,
           [if(code BETWEEN 10000000 AND 99999999,
               try_cast(format('{}-{}-{}', code // 10000, code // 100 % 100, code % 100) AS DATE),
               NULL)
            FOR code IN [sls_order_dt, sls_ship_dt, sls_due_dt]] AS days
    FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_delta) AS r
)
SELECT raw.sls_ord_num, raw.sls_prd_key, raw.sls_cust_id,
       days[1] AS sls_order_dt, days[2] AS sls_ship_dt, days[3] AS sls_due_dt,
       coalesce(raw.sls_quantity * abs(raw.sls_price::BIGINT),
                if(raw.sls_sales > 0, raw.sls_sales, NULL)) AS sls_sales,
       raw.sls_quantity,
       if(raw.sls_price > 0, raw.sls_price,
          raw.sls_sales::BIGINT // nullif(raw.sls_quantity, 0)) AS sls_price,
       raw.extract_date, raw
FROM lines
