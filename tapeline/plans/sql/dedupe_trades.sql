SELECT symbol, trade_id, id, price, qty, time, count(*) OVER loads AS copies
FROM recent_trades
WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
WINDOW loads AS (PARTITION BY symbol, trade_id)
QUALIFY id = max(id) OVER loads
