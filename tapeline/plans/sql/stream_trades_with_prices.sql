-- uses: streamed_trades, streamed_prices
SELECT t.symbol, trade_id, make_timestamp(t.time) AS time, t.price, qty,
    p.price AS quoted_price, make_timestamp(p.time) AS quote_time
FROM streamed_trades AS t
LEFT JOIN streamed_prices AS p ON p.symbol = t.symbol AND p.time BETWEEN t.time - 300000000 AND t.time
QUALIFY row_number() OVER (PARTITION BY t.symbol, trade_id, t.time, t.price, qty ORDER BY p.time DESC, p.price DESC) = 1
