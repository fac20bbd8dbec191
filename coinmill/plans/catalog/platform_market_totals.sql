-- uses: claims(current_entries), latest_snapshots
WITH presence AS (
    SELECT
        platform, doc_id,
        if(isfinite(market_cap) AND market_cap > 0, market_cap, 0) AS cap,
        if(isfinite(total_volume) AND total_volume > 0, total_volume::DOUBLE, 0) AS volume,
        count(*) OVER (PARTITION BY gecko_id) AS platforms
    FROM (SELECT DISTINCT platform, gecko_id FROM claims) LEFT JOIN latest_snapshots USING (gecko_id)
)
SELECT
    platform,
    count(*) AS coins,
    count(doc_id) AS quoted_coins,
    sum(cap) AS total_market_cap,
    sum(volume) AS total_volume,
    sum(cap / platforms) AS split_market_cap
FROM presence
GROUP BY platform
