-- uses: gold_dim_customer
-- Two names are within one edit if they are equal after leaving out at most one letter from each,
-- at the same place. DuckDB's own edit distance counts bytes, not letters.
WITH people AS (
    SELECT customer_id, birthdate, lower(first_name) AS given, lower(last_name) AS name
    FROM gold_dim_customer
    WHERE first_name <> '' AND last_name <> ''
)
SELECT DISTINCT a.customer_id AS id_a, b.customer_id AS id_b,
       (a.name <> b.name)::INTEGER AS name_distance
FROM people AS a JOIN people AS b USING (birthdate, given)
WHERE id_a < id_b AND list_bool_or([
    a.name[:i] = b.name[:i]
    AND list_has_any([a.name[i + 1:], a.name[i + 2:]], [b.name[i + 1:], b.name[i + 2:]])
    FOR i IN range(length(a.name) + 1)
])
