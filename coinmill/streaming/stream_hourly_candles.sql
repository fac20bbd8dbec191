-- uses: logged_quotes
SELECT
    gecko_id,
    timezone('UTC', date_trunc('hour', timezone('UTC', last_updated))) AS hour_start,
    first(current_price ORDER BY last_updated, msg_time, msg_partition, msg_offset) AS open_price,
    max(current_price) AS high_price,
    min(current_price) AS low_price,
    last(current_price ORDER BY last_updated, msg_time, msg_partition, msg_offset) AS close_price,
    count(*) AS messages
FROM logged_quotes
GROUP BY ALL
