-- uses: entries
SELECT symbol, epoch_ms(integers[1]) AS open_time,
    numbers[1] AS open_price, numbers[2] AS high_price, numbers[3] AS low_price, numbers[4] AS close_price,
    numbers[5] AS volume, epoch_ms(integers[2]) AS close_time, integers[3]::INT AS num_trades,
    captured_at, response_id, place
FROM entries
WHERE endpoint = 'klines' AND usable
