-- The newest usable catalog response of each run and crawler.
-- uses: typed_responses
SELECT run_id, crawler, max(response_id) AS response_id
FROM typed_responses
WHERE is_usable AND endpoint = 'coins/list'
GROUP BY ALL
