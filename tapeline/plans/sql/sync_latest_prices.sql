SELECT * FROM mirror_latest_prices
UNION ALL
SELECT * FROM latest_prices ANTI JOIN mirror_latest_prices USING (id)
