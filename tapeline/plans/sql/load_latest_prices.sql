-- uses: entries
SELECT symbol, numbers[1] AS price, captured_at AS time
FROM entries
WHERE endpoint = 'price' AND usable
