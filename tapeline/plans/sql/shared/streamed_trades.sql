-- uses: creates
SELECT symbol, trade_id, price, qty, time, msg_time
FROM creates
WHERE table_name = 'recent_trades' AND symbol IS NOT NULL AND trade_id IS NOT NULL AND time IS NOT NULL
    AND price > 0 AND qty > 0
