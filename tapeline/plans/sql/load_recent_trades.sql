-- uses: entries
SELECT symbol, integers[1] AS trade_id, numbers[1] AS price, numbers[2] AS qty, epoch_ms(integers[2]) AS time
FROM entries
WHERE endpoint = 'trades' AND usable
