-- uses: delivered_markets
SELECT msg_partition, msg_offset, gecko_id, ath_date, atl_date, last_updated FROM delivered_markets
