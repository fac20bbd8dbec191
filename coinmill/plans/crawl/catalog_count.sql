-- uses: typed_responses, response_elements
SELECT
    response_id, response.run_id, response.crawler,
    count(pos)::INTEGER AS entries,
    count(id)::INTEGER AS with_id,
    count(DISTINCT id)::INTEGER AS distinct_ids
FROM typed_responses AS response LEFT JOIN response_elements USING (response_id)
WHERE is_usable AND response.endpoint = 'coins/list'
GROUP BY ALL
