-- The cleaned product versions in two states: as 'loaded' in full, and 'merged' with the daily
-- extracts, in which the last delivery of an id replaces all earlier rows with that id.
WITH states AS (
    SELECT 'loaded' AS state, * FROM crm_prd_info
    UNION ALL BY NAME
    SELECT 'merged' AS state, * FROM crm_prd_info ANTI JOIN crm_prd_delta USING (prd_id)
    UNION ALL BY NAME
    SELECT 'merged' AS state, * FROM crm_prd_delta
    WHERE prd_id IS NOT NULL
    QUALIFY extract_date = max(extract_date) OVER (PARTITION BY prd_id)
)
SELECT state, prd_id,
       translate(v.prd_key[:5], '-', '_') AS cat_id,
       v.prd_key[7:] AS prd_key,
       prd_nm,
       coalesce(v.prd_cost, 0) AS prd_cost,
       coalesce(MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}
                    [lower(trim(v.prd_line, ' '))], 'Unknown') AS prd_line,
       v.prd_start_dt::DATE AS prd_start_dt,
       lead(v.prd_start_dt::DATE - 1) OVER succession AS prd_end_dt,
       extract_date
FROM states AS v
WINDOW succession AS (
    PARTITION BY state, upper(rtrim(v.prd_key, ' '))
    ORDER BY v.prd_start_dt NULLS FIRST, v.prd_id NULLS FIRST, v.prd_key NULLS FIRST,
             v.prd_nm NULLS FIRST, v.prd_cost NULLS FIRST, v.prd_line NULLS FIRST
)
