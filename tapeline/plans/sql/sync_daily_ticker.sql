SELECT * FROM mirror_daily_ticker
UNION ALL
SELECT * FROM daily_ticker ANTI JOIN mirror_daily_ticker USING (id)
