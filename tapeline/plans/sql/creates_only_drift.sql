-- uses: distinct_changes
SELECT table_name, id,
    CASE
        WHEN bool_or(op = 'c') AND arg_max(op, step) IN ('u', 'r') THEN 'outdated'
        WHEN bool_or(op = 'c') AND arg_max(op, step) = 'd' THEN 'deleted'
        WHEN arg_max(op, step) IN ('u', 'r') THEN 'missed'
    END AS drift,
    max(step) - coalesce(max(step) FILTER (op = 'c'), 0) AS skipped_changes,
    arg_max_null(ts_ms, step) AS last_ts_ms
FROM distinct_changes
GROUP BY table_name, id
HAVING drift IS NOT NULL
