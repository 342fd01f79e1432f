-- uses: last_changes
SELECT symbol, count(*) AS live_rows, sum(qty) AS volume, sum(price * qty) AS quote_volume
FROM last_changes
WHERE table_name = 'recent_trades' AND op != 'd' AND symbol IS NOT NULL AND price > 0 AND qty > 0
GROUP BY symbol
