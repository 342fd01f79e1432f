-- uses: polled_klines
SELECT * EXCLUDE (captured_at, response_id, place) FROM polled_klines
