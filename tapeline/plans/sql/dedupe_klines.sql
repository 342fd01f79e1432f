SELECT symbol, open_time, id, open_price, high_price, low_price, close_price, volume, close_time, num_trades,
    count(*) OVER loads AS copies,
    count(DISTINCT (open_price, high_price, low_price, close_price, volume, num_trades)) OVER loads > 1 AS revised
FROM klines
WHERE symbol IS NOT NULL AND open_time IS NOT NULL
WINDOW loads AS (PARTITION BY symbol, open_time)
QUALIFY id = max(id) OVER loads
