-- uses: stored_rows
WITH times(table_name, column_name, epoch) AS (
    SELECT 'recent_trades', 'time', time FROM recent_trades
    UNION ALL SELECT 'order_book', 'captured_at', captured_at FROM order_book
    UNION ALL SELECT 'daily_ticker', 'open_time', open_time FROM daily_ticker
    UNION ALL SELECT 'daily_ticker', 'close_time', close_time FROM daily_ticker
    UNION ALL SELECT 'klines', 'open_time', open_time FROM klines
    UNION ALL SELECT 'klines', 'close_time', close_time FROM klines
    UNION ALL SELECT 'latest_prices', 'time', time FROM latest_prices
)
SELECT table_name, column_name, count(*) AS mended_rows
FROM (
    SELECT table_name, column_name FROM times WHERE epoch BETWEEN 1e12 AND 1e13
    UNION ALL
    SELECT table_name, 'symbol' FROM stored_rows WHERE symbol != upper(trim(symbol, ' '))
    UNION ALL
    SELECT 'order_book', 'side' FROM order_book
    WHERE side NOT IN ('bid', 'ask') AND lower(trim(side, ' ')) IN ('bid', 'buy', 'ask', 'sell')
)
GROUP BY table_name, column_name
