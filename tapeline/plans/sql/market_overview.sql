WITH prices AS (
    SELECT DISTINCT ON (symbol) symbol, TRY_CAST(price AS DOUBLE) AS quoted_price
    FROM latest_prices ORDER BY time DESC NULLS LAST, id DESC
),
trades AS (
    SELECT DISTINCT ON (symbol) symbol, price AS trade_price FROM recent_trades ORDER BY time DESC NULLS LAST, id DESC
),
candles AS (
    SELECT DISTINCT ON (symbol) symbol, close_price AS candle_close
    FROM klines ORDER BY open_time DESC NULLS LAST, id DESC
),
tickers AS (
    SELECT DISTINCT ON (symbol) symbol, high_price AS high_24h, low_price AS low_24h,
        TRY_CAST(last_price AS DOUBLE) AS last_24h
    FROM daily_ticker ORDER BY close_time DESC NULLS LAST, id DESC
),
books AS (
    SELECT symbol,
        max(price) FILTER (newest AND side = 'bid' AND isfinite(price) AND price > 0) AS best_bid,
        min(price) FILTER (newest AND side = 'ask' AND isfinite(price) AND price > 0) AS best_ask
    FROM (SELECT *, update_id = max(update_id) OVER (PARTITION BY symbol) AS newest FROM order_book)
    GROUP BY symbol
)
SELECT symbol, CASE WHEN isfinite(COLUMNS('_')) AND COLUMNS('_') > 0 THEN COLUMNS('_') END
FROM prices
FULL JOIN trades USING (symbol)
FULL JOIN candles USING (symbol)
FULL JOIN tickers USING (symbol)
FULL JOIN books USING (symbol)
WHERE symbol IS NOT NULL
