-- uses: trades
SELECT symbol, time_bucket(INTERVAL 30 MINUTE, time) AS open_time,
    first(price ORDER BY time, trade_id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY time, trade_id) AS close_price,
    sum(qty) AS volume,
    open_time + INTERVAL 30 MINUTE - INTERVAL 1 MILLISECOND AS close_time,
    count(*) AS num_trades
FROM trades
GROUP BY symbol, open_time
