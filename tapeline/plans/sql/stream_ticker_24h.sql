-- uses: streamed_trades
WITH windowed AS (
    SELECT *, date_trunc('hour', make_timestamp(time)) - to_hours(unnest(range(24))) AS open_time
    FROM (SELECT DISTINCT * EXCLUDE (msg_time) FROM streamed_trades)
)
SELECT symbol, open_time, open_time + INTERVAL 24 HOUR AS close_time,
    first(price ORDER BY time, trade_id, price) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY time, trade_id, price) AS last_price,
    sum(qty) AS volume,
    sum(price * qty) AS quote_volume,
    first(trade_id ORDER BY time, trade_id, price) AS first_id,
    last(trade_id ORDER BY time, trade_id, price) AS last_id,
    count(*) AS count
FROM windowed
GROUP BY symbol, open_time
