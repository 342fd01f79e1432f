-- uses: trades
SELECT symbol, time::DATE AS trade_day, count(*) AS trades, sum(qty) AS volume, sum(price * qty) AS quote_volume,
    quote_volume / volume AS vwap,
    quote_volume / sum(sum(price * qty)) OVER (PARTITION BY time::DATE) AS market_share
FROM trades
GROUP BY symbol, trade_day
