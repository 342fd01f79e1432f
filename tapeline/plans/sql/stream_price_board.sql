-- uses: streamed_prices
SELECT symbol, price, make_timestamp(time) AS time
FROM streamed_prices
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY streamed_prices.time DESC, price DESC) = 1
