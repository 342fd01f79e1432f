-- uses: creates
SELECT symbol, time, TRY_CAST(price_text AS DOUBLE) AS price, msg_time, msg_partition, msg_offset
FROM creates
WHERE table_name = 'latest_prices' AND symbol IS NOT NULL AND time IS NOT NULL
    AND isfinite(TRY_CAST(price_text AS DOUBLE)) AND TRY_CAST(price_text AS DOUBLE) > 0
