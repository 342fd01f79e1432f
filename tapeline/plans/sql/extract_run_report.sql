-- uses: feeds, responses
SELECT run_id, min(captured_at) AS started_at, max(captured_at) AS ended_at,
    count(*) AS requests,
    count(*) FILTER (status IS DISTINCT FROM 200) AS failed,
    count(DISTINCT symbol) AS symbols,
    5 * symbols - count(DISTINCT (endpoint, symbol)) FILTER (status = 200 AND table_name IS NOT NULL) AS unanswered,
    5 - count(DISTINCT table_name) FILTER (status = 200) AS dead_endpoints
FROM responses LEFT JOIN feeds USING (endpoint)
GROUP BY run_id
