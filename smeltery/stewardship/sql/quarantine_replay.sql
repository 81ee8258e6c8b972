-- uses: judged_texts, judged_lines
WITH decided AS (
    SELECT file_name, line_no, source_name,
           CASE WHEN reason IS NOT NULL THEN 'quarantined'
                WHEN line_text = '' THEN 'discarded'
                ELSE 'loaded' END AS status,
           correction_id, reason,
           if(status = 'loaded', array_to_string(
               [coalesce(CASE WHEN layout[n] IN ('L', 'I') THEN try_cast(fields[n] AS BIGINT)::VARCHAR
                              WHEN layout[n] = 'T' THEN try_cast(fields[n] AS TIMESTAMP)::VARCHAR
                              ELSE fields[n] END, '')
                FOR n IN range(1, len(fields) + 1)], ','), NULL) AS loaded_row
    FROM judged_texts
    SEMI JOIN (FROM judged_lines WHERE reason IS NOT NULL) USING (file_name, line_no)
    QUALIFY row_number() OVER (
        PARTITION BY file_name, line_no
        ORDER BY if(reason IS NULL, correction_id, NULL) NULLS LAST, correction_id DESC NULLS LAST
    ) = 1
)
SELECT *,
       (SELECT count(*) FROM judged_lines
        WHERE judged_lines.reason IS NULL AND judged_lines.source_name = decided.source_name)
       + count(loaded_row) OVER (PARTITION BY source_name) AS bronze_rows
FROM decided
