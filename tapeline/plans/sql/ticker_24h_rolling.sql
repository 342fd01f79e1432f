-- uses: trades
SELECT symbol, trade_id, time - INTERVAL 24 HOUR AS open_time, time AS close_time,
    arg_min(price, (time, trade_id)) OVER last_day AS open_price,
    max(price) OVER last_day AS high_price,
    min(price) OVER last_day AS low_price,
    arg_max(price, (time, trade_id)) OVER last_day AS last_price,
    sum(qty) OVER last_day AS volume,
    sum(price * qty) OVER last_day AS quote_volume,
    arg_min(trade_id, (time, trade_id)) OVER last_day AS first_id,
    arg_max(trade_id, (time, trade_id)) OVER last_day AS last_id,
    count(*) OVER last_day AS count
FROM trades
WINDOW last_day AS (PARTITION BY symbol ORDER BY time RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
