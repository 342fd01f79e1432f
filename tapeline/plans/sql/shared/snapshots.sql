-- uses: levels
SELECT symbol, update_id, min(captured_at) AS captured_at,
    max(price) FILTER (side = 'bid') AS best_bid,
    min(price) FILTER (side = 'ask') AS best_ask,
    coalesce(sum(quantity) FILTER (side = 'bid'), 0) / sum(quantity) AS bid_share
FROM levels
GROUP BY symbol, update_id
