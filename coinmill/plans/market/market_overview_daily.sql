-- uses: closes
WITH counted AS (
    SELECT
        utc_day,
        if(isfinite(market_cap) AND market_cap > 0, market_cap, NULL) AS cap,
        if(isfinite(total_volume) AND total_volume > 0, total_volume::DOUBLE, 0) AS volume,
        if(isfinite(price_change_percentage_24h), price_change_percentage_24h, NULL) AS change,
        cap / sum(cap) OVER (PARTITION BY utc_day) AS share
    FROM closes
)
SELECT
    utc_day,
    count(*) AS coins,
    coalesce(sum(cap), 0) AS total_market_cap,
    sum(volume) AS total_volume,
    count(*) FILTER (change > 0) AS advancers,
    count(*) FILTER (change < 0) AS decliners,
    median(change) AS median_change,
    max(share) AS top_share,
    sum(share * share) AS concentration
FROM counted
GROUP BY utc_day
