-- uses: logged_markets
WITH pauses AS (
    SELECT
        gecko_id, last_updated,
        epoch_us(last_updated)
            - epoch_us(lag(last_updated) OVER (PARTITION BY gecko_id ORDER BY last_updated)) AS pause
    FROM logged_markets
    WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (pause > 6 * 3600e6) OVER (PARTITION BY gecko_id ORDER BY last_updated)
            AS session_no
    FROM pauses
)
SELECT
    gecko_id,
    min(last_updated) AS session_start,
    max(last_updated) AS session_end,
    count(*) AS messages
FROM numbered
GROUP BY gecko_id, session_no
