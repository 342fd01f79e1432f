SELECT DISTINCT * FROM api_responses WHERE status IS DISTINCT FROM 200
