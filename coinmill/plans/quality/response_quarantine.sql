-- uses: typed_responses, response_elements
SELECT
    response_id, -1 AS pos, run_id, endpoint,
    CASE
        WHEN status IS NULL THEN 'timeout'
        WHEN status <> 200 THEN 'http_error'
        WHEN body_type IS NULL THEN 'not_json'
        ELSE 'not_array'
    END AS reason,
    NULL AS missing_keys
FROM typed_responses
WHERE endpoint IN ('coins/list', 'coins/markets') AND NOT is_usable
UNION ALL
SELECT
    response_id, pos, run_id, endpoint,
    CASE WHEN is_object THEN 'missing_keys' ELSE 'not_object' END,
    CASE WHEN is_object THEN array_to_string(
        [key FOR key IN ['id', 'symbol', 'name', 'platforms'] IF key NOT IN json_keys(element)], ','
    ) END
FROM response_elements
WHERE endpoint = 'coins/list' AND NOT is_entry OR endpoint = 'coins/markets' AND NOT is_object
