SELECT *
FROM (
    VALUES ('price', 'latest_prices'), ('ticker', 'daily_ticker'), ('klines', 'klines'),
        ('trades', 'recent_trades'), ('depth', 'order_book')
) AS feeds (endpoint, table_name)
