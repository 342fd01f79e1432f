-- uses: stored_rows
SELECT table_name, symbol, make_timestamp(max(event_time)) AS newest_time,
    (max(max(event_time)) OVER (PARTITION BY table_name) - max(event_time)) / 1e6 AS behind_seconds
FROM (SELECT * REPLACE (upper(trim(symbol)) AS symbol) FROM stored_rows)
WHERE symbol IS NOT NULL AND event_time IS NOT NULL
GROUP BY table_name, symbol
