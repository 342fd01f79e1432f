SELECT topic, date_trunc('hour', msg_time) AS hour_start,
    count(*) AS deliveries,
    count(*) FILTER (value IS NULL) AS tombstones,
    coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes,
    coalesce(max(octet_length(value)), 0) AS largest_value
FROM change_messages
GROUP BY topic, hour_start
