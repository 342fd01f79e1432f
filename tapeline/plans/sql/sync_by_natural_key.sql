SELECT * FROM mirror_recent_trades
UNION ALL
SELECT s.*
FROM recent_trades AS s
ANTI JOIN mirror_recent_trades AS by_id USING (id)
ANTI JOIN mirror_recent_trades AS by_trade USING (symbol, trade_id)
QUALIFY symbol IS NULL OR trade_id IS NULL OR row_number() OVER (PARTITION BY symbol, trade_id ORDER BY id) = 1
