-- uses: log_returns
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_returns,
    corr(a.log_return, b.log_return) AS correlation
FROM log_returns AS a
JOIN log_returns AS b ON a.open_time = b.open_time AND a.symbol < b.symbol
GROUP BY a.symbol, b.symbol
HAVING shared_returns >= 24 AND correlation >= 0.7
    AND min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
