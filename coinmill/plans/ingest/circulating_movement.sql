-- uses: delivered_markets
SELECT
    msg_partition, msg_offset, gecko_id,
    current_price, total_volume, circulating_supply, circulating_movement
FROM delivered_markets
