-- uses: last_creates
SELECT * EXCLUDE (precedence)
FROM (
    SELECT id, symbol, price, time, ts_ms, 'mirror' AS origin, 1 AS precedence FROM mirror_latest_prices
    UNION ALL
    SELECT id, symbol, price_text, time, ts_ms, 'topic', 2 FROM last_creates WHERE table_name = 'latest_prices'
    UNION ALL
    SELECT id, symbol, price, time, ts_ms, 'store', 3 FROM latest_prices
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY precedence) = 1
