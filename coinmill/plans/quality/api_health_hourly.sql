-- uses: typed_responses
SELECT
    endpoint,
    timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS hour_start,
    count(*) AS calls,
    count(DISTINCT run_id) AS runs,
    count(*) FILTER (status = 200 AND body_type = if(endpoint = 'ping', 'OBJECT', 'ARRAY')) AS usable,
    count(*) FILTER (status IS NULL) AS timeouts,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status NOT IN (200, 429)) AS http_errors,
    count(*) FILTER (status = 200) - usable AS bad_bodies
FROM typed_responses
GROUP BY endpoint, hour_start
