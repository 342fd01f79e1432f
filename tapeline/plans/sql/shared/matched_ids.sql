-- Every id of a store table or its mirror, and whether the two rows are equal.
SELECT 'recent_trades' AS table_name, id, s.id IS NOT NULL AS in_store, m.id IS NOT NULL AS in_mirror,
    s IS NOT DISTINCT FROM m AS equal
FROM recent_trades AS s FULL JOIN mirror_recent_trades AS m USING (id)
UNION ALL
SELECT 'order_book', id, s.id IS NOT NULL, m.id IS NOT NULL, s IS NOT DISTINCT FROM m
FROM order_book AS s FULL JOIN mirror_order_book AS m USING (id)
UNION ALL
SELECT 'daily_ticker', id, s.id IS NOT NULL, m.id IS NOT NULL, s IS NOT DISTINCT FROM m
FROM daily_ticker AS s FULL JOIN mirror_daily_ticker AS m USING (id)
UNION ALL
SELECT 'klines', id, s.id IS NOT NULL, m.id IS NOT NULL, s IS NOT DISTINCT FROM m
FROM klines AS s FULL JOIN mirror_klines AS m USING (id)
UNION ALL
SELECT 'latest_prices', id, s.id IS NOT NULL, m.id IS NOT NULL, s IS NOT DISTINCT FROM m
FROM latest_prices AS s FULL JOIN mirror_latest_prices AS m USING (id)
