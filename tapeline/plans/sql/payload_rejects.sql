-- uses: feeds, ledger
SELECT response_id, endpoint, symbol,
    CASE
        WHEN response_id NOT IN (SELECT response_id FROM bodies) THEN 'bad_body'
        WHEN bad_entries > 0 THEN 'bad_entries'
    END AS reason,
    bad_entries, good_entries
FROM ledger JOIN feeds USING (endpoint)
WHERE status = 200 AND (bad_entries > 0 OR response_id NOT IN (SELECT response_id FROM bodies))
