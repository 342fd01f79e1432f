-- uses: log_returns
SELECT symbol, open_time, log_return,
    count(*) OVER last_day AS candles,
    avg(close_price) OVER last_day AS mean_close,
    stddev_samp(log_return) OVER last_day AS volatility
FROM candles LEFT JOIN log_returns USING (symbol, open_time)
WINDOW last_day AS (PARTITION BY symbol ORDER BY open_time RANGE BETWEEN INTERVAL 1410 MINUTE PRECEDING AND CURRENT ROW)
