-- uses: candles
WITH holes AS (
    SELECT symbol,
        lag(open_time) OVER (PARTITION BY symbol ORDER BY open_time) + INTERVAL 30 MINUTE AS first_missing,
        open_time - INTERVAL 30 MINUTE AS last_missing
    FROM candles
    WHERE epoch_us(open_time) >= 1e15
    QUALIFY first_missing <= last_missing
)
SELECT symbol, first_open_time, least(first_open_time + 999 * INTERVAL 30 MINUTE, last_missing) AS last_open_time,
    date_diff('minute', first_open_time, last_open_time) // 30 + 1 AS candles
FROM (SELECT *, unnest(generate_series(first_missing, last_missing, INTERVAL 500 HOUR)) AS first_open_time FROM holes)
