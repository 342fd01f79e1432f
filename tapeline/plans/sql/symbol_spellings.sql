-- uses: stored_rows
SELECT table_name, symbol, upper(trim(symbol, ' ')) AS usual_symbol,
    count(*) AS stored_rows, min(id) AS first_id, max(id) AS last_id
FROM stored_rows
WHERE symbol != usual_symbol
GROUP BY table_name, symbol
