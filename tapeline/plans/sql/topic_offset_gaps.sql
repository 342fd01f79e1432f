SELECT topic, msg_partition,
    lag(msg_offset) OVER neighbours + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing,
    lag(msg_time) OVER neighbours AS time_before,
    msg_time AS time_after
FROM (SELECT DISTINCT topic, msg_partition, msg_offset, msg_time FROM change_messages)
WINDOW neighbours AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
