-- uses: responses
-- The responses whose body has their endpoint's shape, with its entries as a list.
SELECT *,
    CASE
        WHEN endpoint IN ('price', 'ticker') AND json_type(doc) = 'OBJECT' THEN [doc]
        WHEN endpoint IN ('klines', 'trades') AND json_type(doc) = 'ARRAY' THEN json_extract(doc, '$[*]')
        WHEN endpoint = 'depth'
            AND json_type(doc, '$.lastUpdateId') IN ('BIGINT', 'UBIGINT')
            AND json_type(doc, '$.bids') = 'ARRAY'
            AND json_type(doc, '$.asks') = 'ARRAY'
            THEN json_extract(doc, '$.bids[*]') || json_extract(doc, '$.asks[*]')
    END AS items
FROM responses
WHERE items IS NOT NULL
