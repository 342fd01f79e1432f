-- uses: feeds, ledger
SELECT table_name,
    count(response_id) AS responses,
    count(response_id) FILTER (status IS DISTINCT FROM 200) AS failed,
    count(response_id) FILTER (status = 200 AND good_entries = 0) AS empty_responses,
    coalesce(sum(good_entries), 0)::BIGINT AS rows_loaded,
    NULL::VARCHAR AS error
FROM feeds LEFT JOIN ledger USING (endpoint)
GROUP BY table_name
