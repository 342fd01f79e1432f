SELECT *
FROM (SELECT symbol, id, TRY_CAST(price AS DOUBLE) AS price, make_timestamp(time) AS time FROM latest_prices)
WHERE symbol IS NOT NULL AND time IS NOT NULL AND isfinite(price) AND price > 0
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY time DESC, id DESC) = 1
