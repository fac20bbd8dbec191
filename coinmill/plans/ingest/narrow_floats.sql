-- uses: delivered_markets
SELECT msg_partition, msg_offset, gecko_id, total_volume, circulating_supply FROM delivered_markets
