WITH marked AS (
    SELECT
        *,
        epoch_us(max(loaded_at) OVER ()) AS report_time,
        last_updated = max(last_updated) OVER (PARTITION BY gecko_id) AS is_newest
    FROM market_history
)
SELECT
    gecko_id,
    max(loaded_at) AS last_loaded_at,
    max(last_updated) AS last_quote_at,
    count(*) FILTER (is_newest) AS repeats,
    (report_time - epoch_us(last_quote_at)) / 3600e6 AS age_hours,
    CASE
        WHEN report_time - epoch_us(last_loaded_at) > 72 * 3600e6 THEN 'dropped'
        WHEN age_hours IS NULL OR age_hours > 72 THEN 'frozen'
        ELSE 'fresh'
    END AS freshness
FROM marked
WHERE gecko_id IS NOT NULL
GROUP BY gecko_id, report_time
