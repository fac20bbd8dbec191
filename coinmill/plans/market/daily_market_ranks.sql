-- uses: closes
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY utc_day ORDER BY market_cap DESC) AS cap_rank,
        market_cap / sum(market_cap) OVER (PARTITION BY utc_day) AS market_share
    FROM closes
    WHERE isfinite(market_cap) AND market_cap > 0
)
SELECT
    today.utc_day, today.gecko_id, today.market_cap, today.cap_rank, today.market_share,
    earlier.cap_rank - today.cap_rank AS places_gained,
    today.market_cap_rank AS reported_rank
FROM ranked AS today
LEFT JOIN ranked AS earlier
    ON earlier.gecko_id = today.gecko_id AND earlier.utc_day = today.utc_day - 1
