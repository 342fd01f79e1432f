-- uses: positions
WITH described AS (
    SELECT 'recent_trades' AS table_name, column_name, column_type FROM (DESCRIBE recent_trades)
    UNION ALL
    SELECT 'order_book', column_name, column_type FROM (DESCRIBE order_book)
    UNION ALL
    SELECT 'daily_ticker', column_name, column_type FROM (DESCRIBE daily_ticker)
    UNION ALL
    SELECT 'klines', column_name, column_type FROM (DESCRIBE klines)
    UNION ALL
    SELECT 'latest_prices', column_name, column_type FROM (DESCRIBE latest_prices)
),
declared AS (
    SELECT table_name, column_name AS field, column_type
    FROM described
    WHERE field NOT IN ('source', 'op', 'ts_ms', 'transaction')
),
new_rows AS (
    SELECT table_name, msg_time, doc -> '$.after' AS after FROM positions WHERE has_after AND table_name IS NOT NULL
),
issues AS (
    SELECT table_name, field, 'unknown' AS issue, msg_time
    FROM (SELECT *, unnest(json_keys(after)) AS field FROM new_rows) ANTI JOIN declared USING (table_name, field)
    UNION ALL
    SELECT table_name, field,
        CASE
            WHEN json_type(after, field) IS NULL THEN 'missing'
            WHEN column_type = 'VARCHAR' OR json_type(after, field) IN ('NULL', 'BIGINT', 'UBIGINT') THEN NULL
            WHEN column_type != 'DOUBLE' OR json_type(after, field) != 'DOUBLE' THEN 'wrong_type'
        END,
        msg_time
    FROM new_rows JOIN declared USING (table_name)
)
SELECT table_name, field, issue, count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM issues
WHERE issue IS NOT NULL
GROUP BY table_name, field, issue
