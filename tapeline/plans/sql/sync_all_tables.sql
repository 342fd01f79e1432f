-- uses: feeds, matched_ids
SELECT table_name,
    count(*) FILTER (in_store) AS rows_read,
    count(*) FILTER (in_store AND NOT in_mirror) AS inserted,
    count(*) FILTER (in_store AND in_mirror) AS ignored,
    count(id) AS mirror_rows,
    NULL::VARCHAR AS error
FROM feeds LEFT JOIN matched_ids USING (table_name)
GROUP BY table_name
