-- uses: trades, candles
SELECT c.symbol, open_time, num_trades,
    count(trade_id) AS polled_trades,
    coalesce(sum(qty), 0) AS polled_volume,
    count(*) FILTER (price < low_price OR price > high_price) AS outside_range,
    polled_volume / nullif(volume, 0) AS coverage
FROM candles AS c
LEFT JOIN trades AS t ON t.symbol = c.symbol AND time >= open_time AND time < open_time + INTERVAL 30 MINUTE
GROUP BY c.symbol, open_time, num_trades, volume
