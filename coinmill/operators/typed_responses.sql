-- Every response with the JSON type of its body; null if the body is not strictly valid JSON.
SELECT
    *,
    CASE WHEN NOT regexp_matches(
        regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
    ) THEN try(json_type(body)) END AS body_type,
    coalesce(status = 200 AND body_type = 'ARRAY', false) AS is_usable,
    coalesce(
        endpoint = 'ping' AND status = 200 AND body_type = 'OBJECT'
        AND try(body ->> 'gecko_says') = '(V3) To the Moon!',
        false
    ) AS is_good_ping
FROM api_responses
