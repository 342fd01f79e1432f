-- uses: streamed_trades
WITH on_time AS (
    SELECT DISTINCT * EXCLUDE (msg_time) FROM streamed_trades WHERE epoch_us(msg_time) - time BETWEEN 0 AND 3600000000
)
SELECT symbol, time_bucket(INTERVAL 30 MINUTE, make_timestamp(time)) AS open_time,
    first(price ORDER BY time, trade_id, price) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY time, trade_id, price) AS close_price,
    sum(qty) AS volume,
    count(*) AS num_trades
FROM on_time
GROUP BY symbol, open_time
HAVING open_time + INTERVAL 90 MINUTE <= (SELECT make_timestamp(max(time)) FROM on_time)
