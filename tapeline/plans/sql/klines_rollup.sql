-- uses: candles
SELECT symbol, span, time_bucket(to_hours(hours), open_time) AS period_start,
    arg_min(open_price, open_time) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    arg_max(close_price, open_time) AS close_price,
    sum(volume) AS volume,
    sum(num_trades)::BIGINT AS num_trades,
    count(*) AS candles,
    count(*) = 2 * hours AS complete
FROM (SELECT *, unnest(['1h', '4h', '1d']) AS span, unnest([1, 4, 24]) AS hours FROM candles)
GROUP BY symbol, span, hours, period_start
