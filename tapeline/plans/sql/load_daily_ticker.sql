-- uses: entries
SELECT item ->> '$.symbol' AS symbol,
    numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price, numbers[4] AS last_price,
    numbers[5] AS volume, quote_volume,
    epoch_ms(integers[1]) AS open_time, epoch_ms(integers[2]) AS close_time,
    integers[3] AS first_id, integers[4] AS last_id, integers[5] AS count
FROM entries
WHERE endpoint = 'ticker' AND usable
