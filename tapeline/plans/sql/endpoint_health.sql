-- uses: responses
SELECT endpoint, date_trunc('hour', captured_at) AS hour_start, count(*) AS requests,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
    count(*) FILTER (status IS NULL) AS timeouts,
    count(*) FILTER (status IN (418, 429)) AS throttled,
    count(*) FILTER (status >= 500) AS server_errors,
    failed / requests AS failure_rate
FROM responses
GROUP BY endpoint, hour_start
