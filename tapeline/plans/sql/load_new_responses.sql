-- uses: ledger
SELECT response_id, endpoint, symbol, good_entries AS rows_loaded FROM ledger
