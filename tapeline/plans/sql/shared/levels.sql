SELECT symbol, update_id, side, price, quantity, make_timestamp(captured_at) AS captured_at
FROM order_book
WHERE symbol IS NOT NULL AND update_id IS NOT NULL AND captured_at IS NOT NULL AND side IN ('bid', 'ask')
    AND isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0
QUALIFY row_number() OVER (PARTITION BY symbol, update_id, side, price ORDER BY id DESC) = 1
