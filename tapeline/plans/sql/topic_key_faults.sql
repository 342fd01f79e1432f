-- uses: changes
WITH keyed AS (
    SELECT table_name, id, msg_partition, try(decode(msg_key)::JSON) -> '$.id' AS sent,
        CASE WHEN json_type(sent) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(sent AS BIGINT) END AS key_id
    FROM changes
    QUALIFY row_number() OVER (PARTITION BY table_name, msg_partition, msg_offset) = 1
)
SELECT table_name, id, count(DISTINCT msg_partition) AS partitions, count(*) AS changes,
    count(*) - count(key_id) AS without_key, count(*) FILTER (key_id != id) AS wrong_key
FROM keyed
GROUP BY table_name, id
HAVING partitions > 1 OR without_key > 0 OR wrong_key > 0
