-- uses: streamed_trades
SELECT symbol, time_bucket(INTERVAL 30 MINUTE, make_timestamp(time)) AS open_time,
    first(price ORDER BY time, trade_id, price) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY time, trade_id, price) AS close_price,
    sum(qty) AS volume,
    count(*) AS num_trades
FROM (SELECT DISTINCT * EXCLUDE (msg_time) FROM streamed_trades)
GROUP BY symbol, open_time
