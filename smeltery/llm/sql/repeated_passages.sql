-- Every 400-byte string of every document, spelled in hex, and every 51 words in a row.
-- Only for small corpora.
WITH texts AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, length(digits) // 2 AS n_bytes
    FROM documents
),
bytes AS (
    SELECT doc_id, place, digits[2 * place + 1 : 2 * place + 800] AS string
    FROM (SELECT *, unnest(range(n_bytes)) AS place FROM texts)
),
starts AS (
    SELECT *, length(string) = 800 AND count(*) OVER (PARTITION BY string) > 1 AS repeated FROM bytes
),
judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 399 PRECEDING) AS removed
    FROM starts
),
totals AS (
    SELECT doc_id, count_if(removed) AS n_removed, count_if(removed AND NOT follows) AS n_spans,
           string_agg(string[:2], '' ORDER BY place) FILTER (NOT removed) AS kept
    FROM (SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS follows
          FROM judged)
    GROUP BY doc_id
),
phrases AS (
    SELECT doc_id, place, words[place + 1 : place + 51] AS phrase
    FROM (SELECT *, unnest(range(len(words))) AS place
          FROM (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents))
),
phrase_starts AS (
    SELECT *, len(phrase) = 51 AND count(*) OVER (PARTITION BY phrase) > 1 AS repeated FROM phrases
),
word_totals AS (
    SELECT doc_id, count_if(covered) AS n_repeated_words
    FROM (SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 50 PRECEDING) AS covered
          FROM phrase_starts)
    GROUP BY doc_id
)
SELECT doc_id, n_bytes, coalesce(n_removed, 0)::BIGINT AS n_removed,
       coalesce(n_spans, 0)::BIGINT AS n_spans, sha256(unhex(coalesce(kept, ''))) AS kept_sha256,
       coalesce(n_repeated_words, 0)::BIGINT AS n_repeated_words
FROM texts LEFT JOIN totals USING (doc_id) LEFT JOIN word_totals USING (doc_id)
