-- uses: changes
SELECT DISTINCT table_name, msg_partition, msg_offset, id, op,
    CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS action,
    ts_ms, lsn, tx_id,
    CASE WHEN op = 'd' THEN doc ->> '$.before' ELSE doc ->> '$.after' END AS row_json,
    CASE WHEN source IS NOT NULL THEN doc ->> '$.source' END AS source_json
FROM changes
