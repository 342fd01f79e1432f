-- uses: feeds, envelopes
SELECT table_name,
    count(topic) AS messages,
    count(*) FILTER (op = 'c' AND has_after) AS rows_written,
    count(DISTINCT id) FILTER (op = 'c' AND has_after) AS distinct_ids,
    max(ts_ms) FILTER (op = 'c' AND has_after) AS last_ts_ms
FROM feeds LEFT JOIN envelopes USING (table_name)
GROUP BY table_name
