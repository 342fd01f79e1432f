-- uses: distinct_changes
SELECT tx_id,
    count(*) FILTER (op = 'c') AS creates,
    count(*) FILTER (op = 'r') AS snapshot_reads,
    count(*) FILTER (op = 'u') AS updates,
    count(*) FILTER (op = 'd') AS deletes,
    count(DISTINCT topic) AS tables_touched,
    count(DISTINCT (topic, id)) AS rows_touched,
    min(lsn) AS first_lsn, max(lsn) AS last_lsn, epoch_ms(max(commit_ms)) AS committed_at
FROM distinct_changes
WHERE tx_id IS NOT NULL
GROUP BY tx_id
