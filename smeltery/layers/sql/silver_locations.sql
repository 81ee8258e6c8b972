-- The countries that cleaning knows, with the spellings that the ERP uses for them.
WITH countries(country, spellings) AS (
    VALUES ('Germany', ['DE', 'GERMANY']),
           ('United States', ['US', 'USA', 'UNITED STATES']),
           ('United Kingdom', ['UK', 'GB', 'UNITED KINGDOM']),
           ('France', ['FR', 'FRA', 'FRANCE']),
           ('Canada', ['CANADA']),
           ('Australia', ['AUSTRALIA'])
)
SELECT translate(cid, '-', '') AS cid, coalesce(country, nullif(spelling, ''), 'Unknown') AS cntry
FROM (
    SELECT cid, upper(trim(regexp_replace(cntry, '[\t\n\r\xA0]', '', 'g'), ' ')) AS spelling
    FROM erp_loc_a101
)
LEFT JOIN (SELECT country, unnest(spellings) AS spelling FROM countries) USING (spelling)
