-- uses: distinct_changes
WITH figures AS (
    SELECT *, unnest(['open_price', 'high_price', 'low_price', 'close_price', 'volume', 'num_trades']) AS field
    FROM distinct_changes
    WHERE table_name = 'klines' AND op = 'u' AND json_type(doc, '$.before') = 'OBJECT'
)
SELECT msg_partition, msg_offset, field, id, ts_ms,
    CASE WHEN json_type(doc, '$.before.' || field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract(doc, '$.before.' || field)::DOUBLE END AS old_value,
    CASE WHEN json_type(doc, '$.after.' || field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract(doc, '$.after.' || field)::DOUBLE END AS new_value
FROM figures
WHERE old_value IS DISTINCT FROM new_value
