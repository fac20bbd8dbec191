-- uses: market_requests, typed_responses
WITH finals AS (
    SELECT *, request_no AS batch_no, count(*) OVER request AS tries
    FROM typed_responses
    WHERE endpoint = 'coins/markets'
    WINDOW request AS (PARTITION BY run_id, request_no)
    QUALIFY response_id = max(response_id) OVER request
)
SELECT
    run_id, batch_no, url, coalesce(tries, 0)::INTEGER AS attempts, status,
    strlen(body) AS body_bytes, sha256(body) AS body_sha256,
    CASE
        WHEN tries IS NULL THEN 'no_answer'
        WHEN status IS NULL THEN 'timeout'
        WHEN status <> 200 THEN 'http_error'
        WHEN is_usable THEN 'ok'
        ELSE 'bad_body'
    END AS outcome
FROM market_requests LEFT JOIN finals USING (run_id, batch_no)
