-- uses: envelopes
SELECT *
FROM (SELECT * REPLACE (CASE WHEN op = 'd' THEN before_id ELSE id END AS id) FROM envelopes)
WHERE op IN ('c', 'r', 'u', 'd') AND id IS NOT NULL AND table_name IS NOT NULL
