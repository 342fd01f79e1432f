-- uses: matched_ids
SELECT table_name, (id >> 10) * 1024 AS first_id, first_id + 1023 AS last_id,
    count(*) FILTER (in_store) AS store_rows, count(*) FILTER (in_mirror) AS mirror_rows
FROM matched_ids
GROUP BY table_name, first_id
HAVING NOT bool_and(equal)
