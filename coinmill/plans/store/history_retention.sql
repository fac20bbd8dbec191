WITH aged AS (
    SELECT
        *,
        timezone('UTC', last_updated) AS utc_time,
        timezone('UTC', max(loaded_at) OVER ())::DATE - utc_time::DATE AS age,
        CASE
            WHEN gecko_id IS NULL OR last_updated IS NULL THEN 'unkeyed'
            WHEN age < 7 THEN 'full'
            WHEN age < 30 THEN 'hourly'
            ELSE 'daily'
        END AS tier,
        coalesce(isfinite(current_price) AND current_price > 0, false) AS priced
    FROM market_history
)
SELECT
    doc_id, gecko_id, last_updated, tier,
    tier = 'full' OR tier != 'unkeyed' AND row_number() OVER (
        PARTITION BY gecko_id, date_trunc(if(tier = 'hourly', 'hour', 'day'), utc_time)
        ORDER BY priced DESC, last_updated DESC, doc_id DESC
    ) = 1 AS kept
FROM aged
