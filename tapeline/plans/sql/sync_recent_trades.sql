SELECT * FROM mirror_recent_trades
UNION ALL
SELECT * FROM recent_trades ANTI JOIN mirror_recent_trades USING (id)
