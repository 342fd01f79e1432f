-- uses: candles
SELECT t.id, t.symbol, make_timestamp(t.close_time) AS close_time, count(c.symbol) AS candles,
    max(c.high_price) AS candle_high, min(c.low_price) AS candle_low, sum(c.volume) AS candle_volume,
    CASE WHEN isfinite(t.high_price) AND t.high_price > 0 THEN t.high_price END >= candle_high
        AND CASE WHEN isfinite(t.low_price) AND t.low_price > 0 THEN t.low_price END <= candle_low AS encloses
FROM daily_ticker AS t
LEFT JOIN candles AS c
    ON c.symbol = t.symbol
    AND c.open_time > make_timestamp(t.close_time) - INTERVAL 24 HOUR
    AND c.open_time <= make_timestamp(t.close_time) - INTERVAL 30 MINUTE
GROUP BY t.id, t.symbol, t.close_time, t.high_price, t.low_price
