-- uses: polled_klines
WITH candidates AS (
    SELECT *, 'polled' AS origin FROM polled_klines
    UNION ALL BY NAME
    SELECT * REPLACE (make_timestamp(open_time) AS open_time, make_timestamp(close_time) AS close_time),
        'stored' AS origin
    FROM klines
    WHERE symbol IS NOT NULL AND open_time IS NOT NULL
)
SELECT symbol, open_time, open_price, high_price, low_price, close_price, volume, close_time, num_trades, origin
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY symbol, open_time ORDER BY origin, captured_at DESC, response_id DESC, place DESC, id DESC
) = 1
