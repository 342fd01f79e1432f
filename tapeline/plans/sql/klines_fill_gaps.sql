-- uses: candles
WITH holes AS (
    SELECT *, lead(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS next_time FROM candles
)
SELECT symbol, open_time, open_price, high_price, low_price, close_price, volume, false AS filled FROM candles
UNION ALL
SELECT symbol, unnest(range(open_time + INTERVAL 30 MINUTE, next_time, INTERVAL 30 MINUTE)),
    close_price, close_price, close_price, close_price, 0, true
FROM holes
WHERE next_time <= open_time + 49 * INTERVAL 30 MINUTE
