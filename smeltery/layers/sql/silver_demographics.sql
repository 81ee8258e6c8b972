SELECT regexp_replace(cid, '^nas', '', 'i') AS cid,
       if(bdate <= DATE '2025-12-31', bdate, NULL) AS bdate,
       CASE WHEN regexp_full_match(visible, '(?i)f(emale)? *') THEN 'Female'
            WHEN regexp_full_match(visible, '(?i)m(ale)? *') THEN 'Male'
            ELSE 'Unknown' END AS gen
FROM (
    SELECT *, regexp_replace(trim(gen, ' '), '[\t\n\r\xA0]', '', 'g') AS visible
    FROM erp_cust_az12
)
