-- uses: candles
SELECT later.symbol, later.open_time, ln(later.close_price / earlier.close_price) AS log_return
FROM candles AS later
JOIN candles AS earlier ON earlier.symbol = later.symbol AND earlier.open_time = later.open_time - INTERVAL 30 MINUTE
