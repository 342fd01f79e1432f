-- uses: creates
SELECT id, symbol, open_price, high_price, low_price, last_price, volume, quote_volume,
    open_time, close_time, first_id, last_id, count, source, op, ts_ms, transaction
FROM creates
WHERE table_name = 'daily_ticker'
