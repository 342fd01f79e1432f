-- uses: log_returns
SELECT symbol, count(*) AS observations,
    regr_intercept(log_return, market) AS alpha,
    regr_slope(log_return, market) AS beta,
    CASE WHEN min(log_return) < max(log_return) THEN corr(log_return, market) ** 2 END AS r_squared
FROM (SELECT *, avg(log_return) OVER (PARTITION BY open_time) AS market FROM log_returns)
GROUP BY symbol
HAVING observations >= 24 AND min(market) < max(market)
