-- uses: delivered_markets
SELECT msg_partition, msg_offset, gecko_id, ath_date, last_updated, days_from_ath
FROM delivered_markets
