-- uses: candles
WITH signals AS (
    SELECT *,
        CASE
            WHEN close_price > max(high_price) OVER last_day THEN 1
            WHEN close_price < min(low_price) OVER last_day THEN 0
        END AS signal
    FROM candles
    WINDOW last_day AS (
        PARTITION BY symbol ORDER BY open_time RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
),
positions AS (
    SELECT *, coalesce(last_value(signal IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY open_time), 0) AS held
    FROM signals
),
factors AS (
    SELECT *,
        CASE WHEN lag(held) OVER history = 1 THEN close_price / lag(close_price) OVER history ELSE 1 END
            * CASE WHEN held != lag(held, 1, 0) OVER history THEN 0.999 ELSE 1 END AS factor
    FROM positions
    WINDOW history AS (PARTITION BY symbol ORDER BY open_time)
)
SELECT symbol, open_time, close_price, held AS position, equity,
    equity / greatest(1, max(equity) OVER (PARTITION BY symbol ORDER BY open_time)) AS peak_share
FROM (SELECT *, product(factor) OVER (PARTITION BY symbol ORDER BY open_time) AS equity FROM factors)
