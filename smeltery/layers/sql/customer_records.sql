-- Every CRM customer record with an id, cleaned. `raw` keeps the values that break ties.
-- Records of the full load have no extract_date.
SELECT cst_id, cst_key,
       trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       coalesce(MAP {'s': 'Single', 'm': 'Married'}[lower(trim(r.cst_marital_status, ' '))],
                'Unknown') AS cst_marital_status,
       coalesce(MAP {'f': 'Female', 'm': 'Male'}[lower(trim(r.cst_gndr, ' '))],
                'Unknown') AS cst_gndr,
       cst_create_date, extract_date,
       [coalesce('+' || each, '')
        FOR each IN [r.cst_key, r.cst_firstname, r.cst_lastname, r.cst_marital_status, r.cst_gndr]
       ] AS raw
FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_delta) AS r
WHERE cst_id IS NOT NULL
