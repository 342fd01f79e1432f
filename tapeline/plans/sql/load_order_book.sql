-- uses: entries
SELECT (doc ->> '$.lastUpdateId')::BIGINT AS update_id, symbol,
    CASE WHEN place <= json_array_length(doc, '$.bids') THEN 'bid' ELSE 'ask' END AS side,
    numbers[1] AS price, numbers[2] AS quantity, captured_at
FROM entries
WHERE endpoint = 'depth' AND usable
