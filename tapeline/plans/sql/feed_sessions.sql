WITH polls AS (
    SELECT *, (time - lag(time) OVER (PARTITION BY symbol ORDER BY time)) / 1e6 AS silence
    FROM (SELECT DISTINCT symbol, time FROM latest_prices WHERE symbol IS NOT NULL AND time IS NOT NULL)
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 6 * 3600) OVER (PARTITION BY symbol ORDER BY time) AS session FROM polls
)
SELECT symbol, make_timestamp(min(time)) AS started_at, make_timestamp(max(time)) AS ended_at,
    count(*) AS polls, arg_min_null(silence, time) AS outage_seconds
FROM numbered
GROUP BY symbol, session
