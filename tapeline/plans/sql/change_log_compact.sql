-- uses: last_changes
SELECT table_name, id, msg_partition, msg_offset, op, deliveries
FROM last_changes
JOIN (SELECT table_name, id, count(*) AS deliveries FROM changes GROUP BY ALL) USING (table_name, id)
