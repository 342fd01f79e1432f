SELECT topic,
    first(msg_partition ORDER BY msg_offset, msg_partition) AS msg_partition,
    min(msg_offset) AS msg_offset,
    first(msg_time ORDER BY msg_offset, msg_partition) AS msg_time,
    count(*) AS deliveries,
    count(DISTINCT (msg_partition, msg_offset)) AS positions
FROM change_messages
GROUP BY topic, value, CASE WHEN value IS NULL THEN [change_messages.msg_partition, change_messages.msg_offset] END
