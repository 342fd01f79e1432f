-- uses: levels
SELECT symbol, side, price, update_id, quantity, captured_at
FROM levels
QUALIFY update_id = max(update_id) OVER (PARTITION BY symbol)
