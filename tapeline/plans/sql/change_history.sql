-- uses: distinct_changes
WITH timeline AS (
    SELECT *, lead(ts_ms) OVER (PARTITION BY id ORDER BY step) AS valid_to_ms
    FROM distinct_changes
    WHERE table_name = 'latest_prices' AND ts_ms IS NOT NULL
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY step) AS version, symbol,
    CASE WHEN isfinite(TRY_CAST(price_text AS DOUBLE)) THEN price_text::DOUBLE END AS price,
    ts_ms AS valid_from_ms, valid_to_ms, valid_to_ms IS NULL AS is_current
FROM timeline
WHERE op != 'd'
