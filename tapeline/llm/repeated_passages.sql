-- What the job dedupe_passages returns, in DuckDB's SQL: every window of 35 words is compared as text.
WITH texts AS (
    SELECT row_number() OVER () AS text_number, doc_id,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS MATERIALIZED (
    SELECT text_number, doc_id, unnest(words || [NULL]) AS word, unnest(range(len(words) + 1)) AS place FROM texts
),
windows AS (
    SELECT *, CASE WHEN count(word) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY text_number ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
),
marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY text_number ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM (SELECT *, count(passage) OVER (PARTITION BY passage) > 1 AS repeated FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM marked
GROUP BY text_number, doc_id
