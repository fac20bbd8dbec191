-- One row per element of every usable response.
-- uses: typed_responses
SELECT
    *,
    coalesce(json_type(element) = 'OBJECT', false) AS is_object,
    CASE WHEN is_object THEN element ->> 'id' END AS id,
    is_object AND list_has_all(json_keys(element), ['id', 'symbol', 'name', 'platforms']) AS is_entry
FROM (
    SELECT
        response_id, run_id, crawler, endpoint, fetched_at,
        (generate_subscripts(body -> '$[*]', 1) - 1)::INTEGER AS pos,
        unnest(body -> '$[*]') AS element
    FROM typed_responses
    WHERE is_usable
)
