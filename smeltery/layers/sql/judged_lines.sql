-- uses: judged_texts
-- Every data line of the six extracts with its fields and, if a load refuses it, the reason.
SELECT * EXCLUDE (correction_id, layout) FROM judged_texts
WHERE correction_id IS NULL AND line_text <> ''
