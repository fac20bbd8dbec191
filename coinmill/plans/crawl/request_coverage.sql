-- uses: requested_ids, request_answers, response_elements
WITH mentions AS (
    SELECT run_id, batch_no, gecko_id, true AS asked FROM requested_ids
    UNION ALL
    SELECT run_id, batch_no, id, false
    FROM request_answers JOIN response_elements USING (run_id, response_id)
    WHERE id IS NOT NULL
)
SELECT
    run_id, batch_no, gecko_id,
    (count(*) FILTER (asked))::INTEGER AS times_asked,
    (count(*) FILTER (NOT asked))::INTEGER AS times_answered,
    CASE
        WHEN response_id IS NULL THEN 'request_failed'
        WHEN times_answered = 0 THEN 'missing'
        WHEN times_asked = 0 THEN 'unrequested'
        ELSE 'answered'
    END AS outcome
FROM mentions JOIN request_answers USING (run_id, batch_no)
GROUP BY run_id, batch_no, gecko_id, response_id
