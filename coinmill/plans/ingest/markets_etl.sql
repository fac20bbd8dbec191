-- uses: delivered_markets
SELECT * EXCLUDE (msg_partition, msg_offset, msg_time) FROM delivered_markets
