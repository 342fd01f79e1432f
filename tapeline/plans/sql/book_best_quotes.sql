-- uses: snapshots
SELECT symbol, update_id, captured_at, best_bid, best_ask,
    best_ask - best_bid AS spread, (best_bid + best_ask) / 2 AS mid_price, bid_share
FROM snapshots
