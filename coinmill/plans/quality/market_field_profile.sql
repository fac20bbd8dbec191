WITH cells AS (
    SELECT
        timezone('UTC', loaded_at)::DATE AS load_day,
        field_name,
        text,
        CASE
            WHEN field_name IN ('total_volume', 'circulating_supply') THEN text::FLOAT::DOUBLE
            WHEN field_name NOT IN ('gecko_id', 'symbol', 'name') THEN try_cast(text AS DOUBLE)
        END AS number
    FROM (SELECT loaded_at, COLUMNS(* EXCLUDE (doc_id, loaded_at))::VARCHAR FROM market_history)
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (loaded_at))))
)
SELECT
    load_day, field_name,
    count(*) AS row_count,
    count(*) FILTER (text IS NULL) AS null_count,
    count(*) FILTER (text = '' OR number = 0) AS blank_count,
    count(*) FILTER (NOT isfinite(number)) AS non_finite_count,
    min(number) FILTER (isfinite(number)) AS min_value,
    max(number) FILTER (isfinite(number)) AS max_value
FROM cells
GROUP BY ALL
