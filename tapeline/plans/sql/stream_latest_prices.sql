-- uses: creates
SELECT id, symbol, price_text AS price, time, source, op, ts_ms, transaction
FROM creates
WHERE table_name = 'latest_prices'
