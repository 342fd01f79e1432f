-- Each response once, with the JSON of a successful one.
SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body::JSON END AS doc
FROM (SELECT DISTINCT * FROM api_responses)
