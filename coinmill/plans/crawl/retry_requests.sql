-- uses: requested_ids, request_answers, response_elements
WITH quoted AS (
    SELECT run_id, id AS gecko_id
    FROM request_answers JOIN response_elements USING (run_id, response_id)
), unquoted AS (
    SELECT run_id, gecko_id, row_number() OVER (PARTITION BY run_id ORDER BY min(pos)) - 1 AS place
    FROM requested_ids ANTI JOIN quoted USING (run_id, gecko_id)
    GROUP BY run_id, gecko_id
)
SELECT
    run_id,
    (place // 50)::INTEGER AS batch_no,
    count(*)::INTEGER AS id_count,
    string_agg(gecko_id, ',' ORDER BY place) AS ids,
    any_value(base_url) || 'coins/markets?vs_currency=usd&ids=' || ids
        || '&order=market_cap_desc&per_page=50&page=1&sparkline=False&locale=en' AS url
FROM unquoted JOIN crawl_runs USING (run_id)
GROUP BY run_id, batch_no
