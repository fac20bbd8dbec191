-- uses: logged_markets
SELECT * EXCLUDE (msg_time) FROM logged_markets ORDER BY msg_time, msg_partition, msg_offset LIMIT 5
