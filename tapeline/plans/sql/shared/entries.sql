-- uses: bodies
-- One row per entry, with the integers and the numbers that its table needs.
SELECT * EXCLUDE (items, body),
    list_transform(
        CASE endpoint
            WHEN 'ticker' THEN json_extract(item, ['$.openTime', '$.closeTime', '$.firstId', '$.lastId', '$.count'])
            WHEN 'klines' THEN json_extract(item, ['$[0]', '$[6]', '$[8]'])
            WHEN 'trades' THEN json_extract(item, ['$.id', '$.time'])
            ELSE []
        END,
        lambda v: CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v AS BIGINT) END
    ) AS integers,
    list_transform(
        CASE endpoint
            WHEN 'price' THEN json_extract_string(item, ['$.price'])
            WHEN 'ticker' THEN json_extract_string(
                item, ['$.openPrice', '$.highPrice', '$.lowPrice', '$.lastPrice', '$.volume', '$.quoteVolume']
            )
            WHEN 'klines' THEN json_extract_string(item, ['$[1]', '$[2]', '$[3]', '$[4]', '$[5]'])
            WHEN 'trades' THEN json_extract_string(item, ['$.price', '$.qty'])
            WHEN 'depth' THEN json_extract_string(item, ['$[0]', '$[1]'])
        END,
        lambda v: CASE WHEN isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END
    ) AS numbers,
    CASE json_type(item, '$.quoteVolume')
        WHEN 'VARCHAR' THEN item ->> '$.quoteVolume'
        ELSE regexp_extract(body, '"quoteVolume"\s*:\s*([^\s,}]*)', 1)
    END AS quote_volume,
    list_count(integers) = len(integers)
        AND list_count(numbers) = len(numbers)
        AND (endpoint != 'ticker' OR (item ->> '$.symbol') IS NOT NULL) AS usable
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM bodies)
