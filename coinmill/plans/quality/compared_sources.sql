-- Each source's last price per coin and hour, beside the median of the fresh ones.
WITH offers AS (
    SELECT
        gecko_id,
        time_bucket(INTERVAL 1 HOUR, fetched_at) AS hour_start,
        base_url,
        CASE WHEN last_updated >= fetched_at - INTERVAL 6 HOURS THEN current_price END AS vote
    FROM source_quotes
    WHERE gecko_id IS NOT NULL AND isfinite(current_price) AND current_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY gecko_id, hour_start, base_url ORDER BY fetched_at DESC, quote_id DESC
    ) = 1
)
SELECT *, CASE WHEN votes >= 3 THEN abs(vote / consensus_price - 1) > 0.05 END AS off
FROM offers
JOIN (
    SELECT gecko_id, hour_start, count(vote) AS votes, median(vote) AS consensus_price
    FROM offers
    GROUP BY ALL
) USING (gecko_id, hour_start)
