-- Every delivered message with its value as text, and as JSON if it is exactly one object.
-- DuckDB also takes NaN, Infinity and trailing commas for JSON, so those are ruled out.
SELECT *, CASE WHEN is_json AND try(json_type(text)) = 'OBJECT' THEN text::JSON END AS doc
FROM (
    SELECT
        *,
        try(decode(msg_value)) AS text,
        json_valid(text) AND NOT regexp_matches(
            regexp_replace(text, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]'
        ) AS is_json
    FROM message_log
)
