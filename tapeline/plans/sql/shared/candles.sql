SELECT symbol, make_timestamp(open_time) AS open_time,
    open_price, high_price, low_price, close_price, volume, num_trades
FROM klines
WHERE symbol IS NOT NULL AND klines.open_time % 1800000000 = 0
    AND isfinite(volume) AND volume >= 0 AND low_price > 0 AND isfinite(high_price)
    AND open_price BETWEEN low_price AND high_price AND close_price BETWEEN low_price AND high_price
QUALIFY row_number() OVER (PARTITION BY symbol, klines.open_time ORDER BY id DESC) = 1
