-- uses: levels
SELECT symbol, update_id, side, (row_number() OVER best_first)::INT AS level, price, quantity,
    sum(quantity) OVER best_first AS depth
FROM levels
WINDOW best_first AS (PARTITION BY symbol, update_id, side ORDER BY if(side = 'bid', -price, price))
QUALIFY level <= 10
