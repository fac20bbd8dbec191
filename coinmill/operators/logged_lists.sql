-- Every catalog message once.
-- uses: delivered_lists
SELECT DISTINCT ON (msg_partition, msg_offset) * FROM delivered_lists
