-- uses: logged_quotes
SELECT
    gecko_id, msg_partition, msg_offset, last_updated,
    current_price, market_cap, days_from_ath, circulating_movement
FROM logged_quotes
QUALIFY row_number() OVER (
    PARTITION BY gecko_id
    ORDER BY last_updated DESC, msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
