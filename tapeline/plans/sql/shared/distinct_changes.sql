-- uses: changes
-- Each change at its first delivery, numbered within its row.
SELECT *, row_number() OVER (PARTITION BY table_name, id ORDER BY ts_ms NULLS FIRST, msg_offset, msg_partition) AS step
FROM (
    SELECT * FROM changes
    QUALIFY row_number() OVER (PARTITION BY topic, value ORDER BY msg_offset, msg_partition) = 1
)
