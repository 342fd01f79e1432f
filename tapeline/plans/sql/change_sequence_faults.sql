-- uses: distinct_changes, matched_ids
WITH steps AS (
    SELECT table_name, msg_partition, msg_offset, id, op,
        lag(op) OVER (PARTITION BY table_name, id ORDER BY step) AS previous_op
    FROM distinct_changes
)
SELECT steps.*,
    CASE
        WHEN op = 'c' AND previous_op IN ('c', 'r', 'u') THEN 'create_on_live'
        WHEN op IN ('u', 'd') AND previous_op = 'd' THEN 'change_after_delete'
        WHEN op IN ('u', 'd') AND previous_op IS NULL AND in_store IS NOT TRUE THEN 'unknown_row'
    END AS fault
FROM steps LEFT JOIN matched_ids USING (table_name, id)
WHERE fault IS NOT NULL
