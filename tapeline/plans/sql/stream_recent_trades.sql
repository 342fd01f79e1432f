-- uses: creates
SELECT id, symbol, trade_id, price, qty, time, source, op, ts_ms, transaction
FROM creates
WHERE table_name = 'recent_trades'
