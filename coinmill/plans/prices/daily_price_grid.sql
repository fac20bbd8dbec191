-- uses: closes
WITH grid AS (
    SELECT
        gecko_id,
        unnest(generate_series(min(utc_day), max(utc_day), INTERVAL 1 DAY))::DATE AS utc_day
    FROM closes
    GROUP BY gecko_id
)
SELECT
    grid.gecko_id, grid.utc_day, close_price,
    closes.utc_day AS source_day,
    (grid.utc_day - closes.utc_day)::INTEGER AS days_carried
FROM grid ASOF JOIN closes ON grid.gecko_id = closes.gecko_id AND grid.utc_day >= closes.utc_day
