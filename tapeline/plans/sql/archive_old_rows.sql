-- uses: stored_rows
SELECT table_name, id, symbol, ts_ms, epoch_ms(ts_ms)::DATE AS capture_day,
    CASE WHEN capture_day < max(capture_day) OVER () - 2 THEN 'archive' ELSE 'store' END AS place
FROM stored_rows
