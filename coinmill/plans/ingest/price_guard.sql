-- uses: delivered_markets
SELECT
    msg_partition, msg_offset, gecko_id, current_price, total_volume,
    total_volume::DOUBLE / nullif(current_price, 0) AS coins_traded
FROM delivered_markets
