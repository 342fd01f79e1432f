-- uses: entries
SELECT responses.* EXCLUDE (doc, body),
    coalesce(good_entries, 0) AS good_entries, coalesce(bad_entries, 0) AS bad_entries
FROM responses
LEFT JOIN (
    SELECT response_id, count(*) FILTER (usable) AS good_entries, count(*) FILTER (NOT usable) AS bad_entries
    FROM entries
    GROUP BY response_id
) USING (response_id)
