-- uses: feeds, last_changes, stored_rows
SELECT table_name,
    count(id) FILTER (op IS NULL) AS untouched_rows,
    count(id) FILTER (op != 'd') AS changed_rows,
    count(id) FILTER (op = 'd') AS deleted_ids
FROM feeds
LEFT JOIN (SELECT table_name, id, op FROM stored_rows FULL JOIN last_changes USING (table_name, id)) USING (table_name)
GROUP BY table_name
