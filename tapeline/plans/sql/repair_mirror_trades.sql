-- uses: matched_ids
SELECT id, CASE WHEN NOT in_mirror THEN 'insert' WHEN in_store THEN 'update' ELSE 'delete' END AS action
FROM matched_ids
WHERE table_name = 'recent_trades' AND NOT equal
