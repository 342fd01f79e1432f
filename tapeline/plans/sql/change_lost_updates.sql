-- uses: distinct_changes
WITH fields AS (
    SELECT column_name AS field, column_type, row_number() OVER () AS place
    FROM (DESCRIBE klines)
    WHERE field NOT IN ('source', 'op', 'ts_ms', 'transaction')
),
pairs AS (
    SELECT later.msg_partition, later.msg_offset, id, later.ts_ms, field, place,
        list_transform(
            [later.doc -> '$.before' -> field, earlier.doc -> '$.after' -> field],
            lambda v: CASE
                WHEN column_type = 'VARCHAR' THEN v ->> '$'
                WHEN column_type = 'DOUBLE' AND json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v::DOUBLE::VARCHAR
                WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN v ->> '$'
            END
        ) AS pair
    FROM distinct_changes AS later
    JOIN distinct_changes AS earlier USING (table_name, id), fields
    WHERE table_name = 'klines' AND earlier.step = later.step - 1 AND earlier.op != 'd'
        AND later.op = 'u' AND json_type(later.doc, '$.before') = 'OBJECT'
)
SELECT msg_partition, msg_offset, id, ts_ms, string_agg(field, ',' ORDER BY place) AS differing_columns
FROM pairs
WHERE pair[1] IS DISTINCT FROM pair[2]
GROUP BY msg_partition, msg_offset, id, ts_ms
