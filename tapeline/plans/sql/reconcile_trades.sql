SELECT id,
    CASE WHEN s.id IS NULL THEN m.symbol ELSE s.symbol END AS symbol,
    CASE WHEN m.id IS NULL THEN 'only_store' WHEN s.id IS NULL THEN 'only_mirror' ELSE 'differs' END AS status,
    CASE WHEN status = 'differs' THEN concat_ws(
        ',',
        CASE WHEN s.symbol IS DISTINCT FROM m.symbol THEN 'symbol' END,
        CASE WHEN s.trade_id IS DISTINCT FROM m.trade_id THEN 'trade_id' END,
        CASE WHEN s.price IS DISTINCT FROM m.price THEN 'price' END,
        CASE WHEN s.qty IS DISTINCT FROM m.qty THEN 'qty' END,
        CASE WHEN s.time IS DISTINCT FROM m.time THEN 'time' END,
        CASE WHEN s.source IS DISTINCT FROM m.source THEN 'source' END,
        CASE WHEN s.op IS DISTINCT FROM m.op THEN 'op' END,
        CASE WHEN s.ts_ms IS DISTINCT FROM m.ts_ms THEN 'ts_ms' END,
        CASE WHEN s.transaction IS DISTINCT FROM m.transaction THEN 'transaction' END
    ) END AS differing_columns
FROM recent_trades AS s FULL JOIN mirror_recent_trades AS m USING (id)
WHERE s IS DISTINCT FROM m
