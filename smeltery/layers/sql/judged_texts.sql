-- Every line of the six extracts but the headers, and every correction of one, with its fields and,
-- if a load refuses it, the reason.
-- Layouts: L 64-bit integer, I 32-bit integer, S text, D date, T date with optional time.
WITH layouts(source_name, layout) AS (
    VALUES ('cust_info', 'LSSSSSD'), ('prd_info', 'LSSISTT'), ('sales_details', 'SSLIIIIII'),
           ('cust_az12', 'SDS'), ('loc_a101', 'SS'), ('px_cat_g1v2', 'SSSS')
),
texts AS (
    SELECT *, NULL::BIGINT AS correction_id FROM extract_lines
    UNION ALL BY NAME
    SELECT DISTINCT extract_corrections.*, source_name
    FROM extract_corrections JOIN extract_lines USING (file_name, line_no)
    WHERE extract_corrections.line_text IS NOT NULL
),
data_lines AS (
    SELECT file_name, line_no, correction_id, source_name, layout, bare AS line_text,
           string_split(bare, ',') AS parts
    FROM (SELECT *, regexp_replace(line_text, '\r\z', '') AS bare FROM texts)
    JOIN layouts USING (source_name)
    WHERE line_no <> 1
),
cells AS (
    SELECT layout, line_text, unnest(parts) AS cell, unnest(string_split(layout, '')) AS kind
    FROM data_lines
),
faults AS (
    SELECT layout, line_text,
           bool_or(kind IN ('L', 'I') AND NOT regexp_full_match(cell, '-?[0-9]+')
                   OR kind = 'L' AND try_cast(cell AS BIGINT) IS NULL
                   OR kind = 'I' AND try_cast(cell AS INTEGER) IS NULL) AS bad_integer,
           bool_or(kind IN ('D', 'T') AND NOT coalesce(
                   regexp_matches(cell, '^[0-9]{4}-') AND cell NOT LIKE '0000%'
                   AND (strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d') = cell
                        OR kind = 'T'
                        AND strftime(try_cast(cell AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = cell),
                   false)) AS bad_date,
           bool_or(kind = 'S' AND length(cell) > 50) AS too_long
    FROM cells
    WHERE cell <> ''
    GROUP BY layout, line_text
)
SELECT file_name, line_no, correction_id, source_name, layout,
       CASE WHEN line_text = '' THEN NULL
            WHEN len(parts) <> length(layout) THEN 'field_count'
            WHEN bad_integer THEN 'bad_integer'
            WHEN bad_date THEN 'bad_date'
            WHEN too_long THEN 'too_long' END AS reason,
       line_text,
       [nullif(part, '') FOR part IN parts] AS fields
FROM data_lines
LEFT JOIN faults USING (layout, line_text)
