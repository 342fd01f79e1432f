WITH polled AS (
    SELECT symbol, trade_id, make_timestamp(arg_max_null(time, id)) AS time
    FROM recent_trades
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    GROUP BY symbol, trade_id
)
SELECT symbol,
    lag(trade_id) OVER neighbours + 1 AS first_missing,
    trade_id - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    lag(time) OVER neighbours AS time_before,
    time AS time_after
FROM polled
WINDOW neighbours AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY missing > 0
