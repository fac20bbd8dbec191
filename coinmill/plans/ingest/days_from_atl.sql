-- uses: delivered_markets
SELECT msg_partition, msg_offset, gecko_id, atl_date, last_updated, days_from_atl
FROM delivered_markets
