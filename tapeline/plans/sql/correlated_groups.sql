-- uses: linked_pairs
WITH RECURSIVE edges AS (
    SELECT symbol_a AS symbol, symbol_b AS other FROM linked_pairs
    UNION ALL
    SELECT symbol_b, symbol_a FROM linked_pairs
),
reachable AS (
    SELECT DISTINCT symbol, symbol AS member FROM candles
    UNION
    SELECT reachable.symbol, edges.other FROM reachable JOIN edges ON edges.symbol = reachable.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM edges WHERE edges.symbol = reachable.symbol) AS links
FROM reachable
GROUP BY symbol
