-- uses: stored_markets(market_project)
WITH last_prices AS (
    SELECT gecko_id, last_updated::DATE AS utc_day, base_url, current_price
    FROM stored_markets JOIN crawl_runs USING (run_id)
    WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
        AND current_price > 0 AND isfinite(current_price)
    QUALIFY row_number() OVER (
        PARTITION BY gecko_id, utc_day, base_url
        ORDER BY last_updated DESC, run_id DESC, batch_no DESC, pos DESC
    ) = 1
)
SELECT
    gecko_id, utc_day,
    count(*) AS sources,
    min(current_price) AS low_price,
    first(base_url ORDER BY current_price, base_url) AS low_source,
    max(current_price) AS high_price,
    last(base_url ORDER BY current_price, base_url) AS high_source,
    high_price / low_price - 1 AS spread
FROM last_prices
GROUP BY gecko_id, utc_day
HAVING sources > 1
