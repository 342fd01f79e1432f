-- uses: streamed_prices
WITH accepted AS (
    SELECT symbol, make_timestamp(time) AS time, price
    FROM streamed_prices AS p
    WINDOW earlier AS (
        PARTITION BY symbol ORDER BY msg_time, msg_partition, msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY coalesce(p.time > max(p.time) OVER earlier, true)
)
SELECT symbol, time, price,
    lag(time) OVER in_turn AS previous_time,
    lag(price) OVER in_turn AS previous_price,
    price / previous_price AS price_ratio
FROM accepted
WINDOW in_turn AS (PARTITION BY symbol ORDER BY time)
QUALIFY price_ratio > 1.02 OR price_ratio < 0.98
