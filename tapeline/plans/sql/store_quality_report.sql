-- uses: feeds
WITH facts AS (
    SELECT 'recent_trades' AS table_name, price::VARCHAR AS price, time,
        [symbol, trade_id::VARCHAR] AS natural_key,
        [unpack(COLUMNS(* EXCLUDE (source, op, ts_ms, transaction))::VARCHAR)] AS own
    FROM recent_trades
    UNION ALL
    SELECT 'order_book' AS table_name, price::VARCHAR AS price, captured_at AS time,
        [symbol, update_id::VARCHAR, side, (price + 0.0)::VARCHAR] AS natural_key,
        [unpack(COLUMNS(* EXCLUDE (source, op, ts_ms, transaction))::VARCHAR)] AS own
    FROM order_book
    UNION ALL
    SELECT 'daily_ticker' AS table_name, last_price::VARCHAR AS price, close_time AS time,
        [symbol, close_time::VARCHAR] AS natural_key,
        [unpack(COLUMNS(* EXCLUDE (source, op, ts_ms, transaction))::VARCHAR)] AS own
    FROM daily_ticker
    UNION ALL
    SELECT 'klines' AS table_name, close_price::VARCHAR AS price, open_time AS time,
        [symbol, open_time::VARCHAR] AS natural_key,
        [unpack(COLUMNS(* EXCLUDE (source, op, ts_ms, transaction))::VARCHAR)] AS own
    FROM klines
    UNION ALL
    SELECT 'latest_prices' AS table_name, price::VARCHAR AS price, time,
        [symbol, time::VARCHAR] AS natural_key,
        [unpack(COLUMNS(* EXCLUDE (source, op, ts_ms, transaction))::VARCHAR)] AS own
    FROM latest_prices
)
SELECT table_name,
    count(own) AS total_rows,
    count(*) FILTER (list_count(own) < len(own)) AS null_rows,
    count(price)
        - count(*) FILTER (isfinite(TRY_CAST(price AS DOUBLE)) AND TRY_CAST(price AS DOUBLE) > 0) AS bad_prices,
    count(*) FILTER (time < 1000000000000000) AS bad_times,
    count(natural_key) FILTER (list_count(natural_key) = len(natural_key))
        - count(DISTINCT natural_key) FILTER (list_count(natural_key) = len(natural_key)) AS repeated_rows
FROM feeds LEFT JOIN facts USING (table_name)
GROUP BY table_name
