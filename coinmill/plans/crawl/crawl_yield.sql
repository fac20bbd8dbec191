-- uses: admitted_runs, run_catalogs, response_elements, market_requests, request_answers
WITH listed AS (
    SELECT run_id, count(*) FILTER (is_entry) AS entries, count(*) FILTER (NOT is_entry) AS bad
    FROM response_elements
    WHERE response_id IN (SELECT response_id FROM run_catalogs WHERE crawler = 'lists')
    GROUP BY ALL
), objects AS (
    SELECT response_id, count(*) FILTER (is_object) AS quotes FROM response_elements GROUP BY ALL
), asked AS (
    SELECT
        run_id, count(*) AS requests, sum(id_count) AS ids,
        count(*) FILTER (response_id IS NULL) AS failed, sum(quotes) AS quotes
    FROM market_requests
    JOIN request_answers USING (run_id, batch_no)
    LEFT JOIN objects USING (response_id)
    GROUP BY ALL
)
SELECT
    crawl_runs.*,
    run_id IN (SELECT run_id FROM admitted_runs) AS admitted,
    coalesce(entries, 0) AS entries,
    coalesce(bad, 0) AS bad_entries,
    coalesce(requests, 0) AS requests,
    coalesce(ids, 0)::BIGINT AS ids_asked,
    coalesce(failed, 0) AS failed_requests,
    coalesce(quotes, 0)::BIGINT AS quotes
FROM crawl_runs LEFT JOIN listed USING (run_id) LEFT JOIN asked USING (run_id)
