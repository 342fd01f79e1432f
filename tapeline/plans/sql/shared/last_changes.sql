-- uses: changes
SELECT * FROM changes
QUALIFY row_number() OVER (
    PARTITION BY table_name, id ORDER BY ts_ms DESC NULLS LAST, msg_offset DESC, msg_partition DESC
) = 1
