-- uses: creates
SELECT id, symbol, open_time, open_price, high_price, low_price, close_price, volume, close_time,
    TRY_CAST(num_trades AS INT) AS num_trades, source, op, ts_ms, transaction
FROM creates
WHERE table_name = 'klines'
