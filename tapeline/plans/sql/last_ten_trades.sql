-- uses: trades
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY time DESC, trade_id DESC))::INT AS recency,
    trade_id, price, qty, time
FROM trades
QUALIFY recency <= 10
