-- uses: logged_quotes
WITH versions AS (
    SELECT
        gecko_id, last_updated,
        last(current_price ORDER BY msg_time, msg_partition, msg_offset) AS current_price
    FROM logged_quotes
    GROUP BY ALL
)
SELECT
    *,
    lag(last_updated) OVER coin AS previous_at,
    lag(current_price) OVER coin AS previous_price,
    current_price / previous_price - 1 AS change_share
FROM versions
WINDOW coin AS (PARTITION BY gecko_id ORDER BY last_updated)
QUALIFY abs(change_share) > 0.1
