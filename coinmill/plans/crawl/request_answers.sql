-- Each market request with its newest usable response, if any.
-- uses: market_requests, typed_responses
SELECT request.run_id, batch_no, max(response_id) AS response_id
FROM market_requests AS request
LEFT JOIN typed_responses AS response
    ON response.run_id = request.run_id AND request_no = batch_no
    AND endpoint = 'coins/markets' AND is_usable
GROUP BY ALL
