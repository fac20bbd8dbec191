-- uses: with_metrics(closes)
SELECT
    date_trunc('week', utc_day)::DATE AS week_start,
    row_number() OVER (
        PARTITION BY week_start ORDER BY median(circulating_movement) DESC, gecko_id
    )::INTEGER AS place,
    gecko_id,
    count(*)::INTEGER AS days_seen,
    median(circulating_movement) AS median_movement,
    max(circulating_movement) AS max_movement
FROM with_metrics
WHERE isfinite(total_volume) AND total_volume >= 0
    AND isfinite(circulating_supply) AND circulating_supply > 0
GROUP BY week_start, gecko_id
QUALIFY place <= 20
