-- uses: candles
WITH days AS (
    SELECT symbol, open_time::DATE AS trade_day,
        arg_min(open_price, open_time) AS open_price, arg_max(close_price, open_time) AS close_price
    FROM candles
    GROUP BY symbol, trade_day
),
movers AS (
    SELECT *, close_price / open_price AS price_ratio, if(price_ratio > 1, 'gainer', 'loser') AS direction
    FROM days
    WHERE price_ratio != 1
)
SELECT trade_day, direction, (row_number() OVER greatest_first)::INT AS place,
    symbol, open_price, close_price, price_ratio
FROM movers
WINDOW greatest_first AS (
    PARTITION BY trade_day, direction ORDER BY if(direction = 'gainer', -price_ratio, price_ratio), symbol
)
QUALIFY place <= 5
