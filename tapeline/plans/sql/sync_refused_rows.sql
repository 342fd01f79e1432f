-- uses: stored_rows, creates, matched_ids
WITH offered AS (
    SELECT *, CASE WHEN id IS NULL THEN 'id' WHEN symbol IS NULL THEN 'symbol' END AS reason
    FROM (
        SELECT table_name, id, symbol, ts_ms, [0] AS turn FROM stored_rows
        UNION ALL
        SELECT table_name, id, symbol, ts_ms, [1, msg_offset, msg_partition] FROM creates
    )
)
SELECT table_name, id, symbol, ts_ms,
    CASE
        WHEN reason IS NOT NULL THEN 'refused'
        WHEN in_mirror OR row_number() OVER (PARTITION BY table_name, id, reason ORDER BY turn) > 1 THEN 'ignored'
        ELSE 'inserted'
    END AS outcome,
    reason
FROM offered LEFT JOIN matched_ids USING (table_name, id)
