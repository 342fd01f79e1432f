-- uses: positions
SELECT topic,
    CASE WHEN value IS NULL THEN 'tombstone' WHEN op IN ('c', 'r', 'u', 'd') THEN op ELSE 'other' END AS kind,
    count(*) AS messages, min(msg_time) AS first_seen, max(msg_time) AS last_seen
FROM positions
GROUP BY topic, kind
