-- uses: creates
SELECT id, update_id, symbol, side, price, quantity, captured_at, source, op, ts_ms, transaction
FROM creates
WHERE table_name = 'order_book'
