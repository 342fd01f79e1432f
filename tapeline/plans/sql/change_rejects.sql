-- uses: positions
SELECT table_name, msg_partition, msg_offset, msg_time,
    CASE
        WHEN doc IS NULL THEN 'not_json'
        WHEN op IS NULL AND json_type(doc, '$.payload') = 'OBJECT' THEN 'wrapped'
        WHEN op IS NULL OR op NOT IN ('c', 'r', 'u', 'd') THEN 'bad_op'
        WHEN json_type(doc, if(op = 'd', '$.before', '$.after')) IS DISTINCT FROM 'OBJECT' THEN 'no_row'
        WHEN if(op = 'd', before_id, id) IS NULL THEN 'no_key'
    END AS reason,
    octet_length(value) AS value_bytes
FROM positions
WHERE table_name IS NOT NULL AND value IS NOT NULL AND reason IS NOT NULL
