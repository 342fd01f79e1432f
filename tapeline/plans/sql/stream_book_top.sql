-- uses: creates
WITH newest AS (
    SELECT symbol, update_id, side, price
    FROM creates
    WHERE table_name = 'order_book' AND symbol IS NOT NULL AND side IN ('bid', 'ask') AND price > 0 AND quantity > 0
    QUALIFY update_id = max(update_id) OVER (PARTITION BY symbol)
)
SELECT symbol, update_id,
    max(price) FILTER (side = 'bid') AS best_bid,
    min(price) FILTER (side = 'ask') AS best_ask,
    count(DISTINCT price) FILTER (side = 'bid') AS bid_levels,
    count(DISTINCT price) FILTER (side = 'ask') AS ask_levels
FROM newest
GROUP BY symbol, update_id
