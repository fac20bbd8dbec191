SELECT response_id, run_id, crawler, fetched_at, status, body
FROM api_responses
WHERE endpoint = 'coins/list'
