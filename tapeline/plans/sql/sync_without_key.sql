SELECT * FROM mirror_latest_prices
UNION ALL BY NAME
SELECT * FROM latest_prices
