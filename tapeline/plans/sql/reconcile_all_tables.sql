-- uses: feeds, matched_ids
SELECT table_name,
    count(*) FILTER (equal) AS equal_rows,
    count(*) FILTER (in_store AND in_mirror AND NOT equal) AS differing_rows,
    count(*) FILTER (NOT in_mirror) AS only_store,
    count(*) FILTER (NOT in_store) AS only_mirror,
    differing_rows + only_store + only_mirror = 0 AS in_sync
FROM feeds LEFT JOIN matched_ids USING (table_name)
GROUP BY table_name
