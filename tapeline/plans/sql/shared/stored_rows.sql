SELECT 'recent_trades' AS table_name, id, symbol, time AS event_time, ts_ms FROM recent_trades
UNION ALL
SELECT 'order_book', id, symbol, captured_at, ts_ms FROM order_book
UNION ALL
SELECT 'daily_ticker', id, symbol, close_time, ts_ms FROM daily_ticker
UNION ALL
SELECT 'klines', id, symbol, open_time, ts_ms FROM klines
UNION ALL
SELECT 'latest_prices', id, symbol, time, ts_ms FROM latest_prices
