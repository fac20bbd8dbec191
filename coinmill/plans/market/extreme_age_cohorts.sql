-- uses: with_metrics(latest_snapshots)
WITH banded AS (
    SELECT
        *,
        [
            CASE
                WHEN days < 0 THEN 'future'
                WHEN days <= 30 THEN 'month'
                WHEN days <= 365 THEN 'year'
                WHEN days > 365 THEN 'older'
                ELSE 'unknown'
            END
            FOR days IN [days_from_ath, days_from_atl]
        ] AS bands
    FROM with_metrics
)
SELECT
    coalesce(bands[1], 'all') AS ath_band,
    coalesce(bands[2], 'all') AS atl_band,
    count(*) AS coins,
    sum(if(isfinite(market_cap) AND market_cap > 0, market_cap, 0)) AS total_market_cap,
    avg(ath_change_percentage) FILTER (isfinite(ath_change_percentage)) AS mean_ath_change
FROM banded
GROUP BY CUBE (bands[1], bands[2])
HAVING count(*) > 0
