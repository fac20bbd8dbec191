-- uses: typed_responses
SELECT
    run_id,
    count(*) FILTER (endpoint = 'ping') AS pings,
    count(*) FILTER (is_good_ping) > 0 AS admitted,
    min(fetched_at) FILTER (is_good_ping) AS admitted_at,
    CASE WHEN admitted THEN count(*) FILTER (endpoint <> 'ping') ELSE 0 END AS admitted_responses
FROM crawl_runs LEFT JOIN typed_responses USING (run_id)
GROUP BY run_id
