-- uses: logged_markets
SELECT
    msg_partition, msg_offset, gecko_id, last_updated,
    (epoch_us(msg_time) - epoch_us(last_updated)) / 1e6 AS lag_seconds,
    CASE
        WHEN lag_seconds IS NULL THEN 'undated'
        WHEN lag_seconds > 3600 THEN 'late'
        WHEN lag_seconds < -300 THEN 'ahead'
        ELSE 'on_time'
    END AS route
FROM logged_markets
