-- uses: delivered_lists
SELECT * EXCLUDE (msg_time) FROM delivered_lists
