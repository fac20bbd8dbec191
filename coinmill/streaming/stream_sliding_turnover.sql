-- uses: logged_markets
WITH placed AS (
    SELECT
        gecko_id, circulating_movement,
        to_timestamp((floor(epoch(last_updated) / 21600) - unnest(range(4))) * 21600) AS period_start
    FROM logged_markets
    WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
        AND isfinite(circulating_movement) AND circulating_movement >= 0
)
SELECT
    gecko_id, period_start,
    period_start + INTERVAL 24 HOURS AS period_end,
    count(*) AS messages,
    avg(circulating_movement) AS mean_movement,
    max(circulating_movement) AS max_movement
FROM placed
GROUP BY gecko_id, period_start
