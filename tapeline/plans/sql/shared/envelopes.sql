-- Every delivery with the fields of its envelope and of its new row, null where missing or wrongly typed.
WITH parsed AS (
    SELECT *, try(decode(value)::JSON) AS any_json, CASE WHEN json_type(any_json) = 'OBJECT' THEN any_json END AS doc
    FROM change_messages
),
fields AS (
    SELECT *,
        doc -> '$.after.id' AS int_id,
        doc -> '$.after.trade_id' AS int_trade_id,
        doc -> '$.after.time' AS int_time,
        doc -> '$.after.update_id' AS int_update_id,
        doc -> '$.after.captured_at' AS int_captured_at,
        doc -> '$.after.open_time' AS int_open_time,
        doc -> '$.after.close_time' AS int_close_time,
        doc -> '$.after.first_id' AS int_first_id,
        doc -> '$.after.last_id' AS int_last_id,
        doc -> '$.after.count' AS int_count,
        doc -> '$.after.num_trades' AS int_num_trades,
        doc -> '$.before.id' AS int_before_id,
        doc -> '$.ts_ms' AS int_ts_ms,
        doc -> '$.source.ts_ms' AS int_commit_ms,
        doc -> '$.source.txId' AS int_tx_id,
        doc -> '$.source.lsn' AS int_lsn,
        doc -> '$.after.price' AS real_price,
        doc -> '$.after.qty' AS real_qty,
        doc -> '$.after.quantity' AS real_quantity,
        doc -> '$.after.open_price' AS real_open_price,
        doc -> '$.after.high_price' AS real_high_price,
        doc -> '$.after.low_price' AS real_low_price,
        doc -> '$.after.close_price' AS real_close_price,
        doc -> '$.after.volume' AS real_volume
    FROM parsed
)
SELECT topic, msg_partition, msg_offset, msg_time, msg_key, value, doc,
    nullif(regexp_extract(topic, '^cdc\.market\.(recent_trades|order_book|daily_ticker|klines|latest_prices)$', 1), '')
        AS table_name,
    doc ->> '$.op' AS op,
    json_type(doc, '$.after') = 'OBJECT' AS has_after,
    CASE WHEN json_type(doc, '$.source') = 'OBJECT' THEN '{}' END AS source,
    CASE WHEN json_type(doc, '$.transaction') = 'OBJECT' THEN '{}' END AS transaction,
    doc ->> '$.after.symbol' AS symbol,
    doc ->> '$.after.side' AS side,
    doc ->> '$.after.price' AS price_text,
    doc ->> '$.after.last_price' AS last_price,
    doc ->> '$.after.quote_volume' AS quote_volume,
    CASE WHEN json_type(COLUMNS('^int_(.*)')) IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(COLUMNS('^int_(.*)') AS BIGINT) END AS "\1",
    CASE WHEN json_type(COLUMNS('^real_(.*)')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(COLUMNS('^real_(.*)') AS DOUBLE) END AS "\1"
FROM fields
