-- uses: trades, snapshots
WITH quotes AS (SELECT DISTINCT ON (symbol, captured_at) * FROM snapshots ORDER BY update_id DESC)
SELECT t.symbol, trade_id, price, time, update_id, captured_at AS quote_time, best_bid, best_ask
FROM trades AS t
ASOF LEFT JOIN quotes AS q ON t.symbol = q.symbol AND time >= captured_at
