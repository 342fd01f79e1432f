SELECT * FROM mirror_klines
UNION ALL
SELECT * FROM klines ANTI JOIN mirror_klines USING (id)
