SELECT symbol, trade_id, price, qty, make_timestamp(time) AS time
FROM recent_trades
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL AND time IS NOT NULL
    AND isfinite(price) AND price > 0 AND isfinite(qty) AND qty > 0
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id DESC) = 1
