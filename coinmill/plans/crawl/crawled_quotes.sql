-- The objects in each request's answer, as message objects.
-- uses: request_answers, response_elements
SELECT
    run_id, batch_no, pos,
    json_merge_patch(element, json_object('gecko_id', element -> 'id')) AS doc
FROM request_answers JOIN response_elements USING (run_id, response_id)
WHERE is_object
