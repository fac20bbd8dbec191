-- Every market message once.
-- uses: delivered_markets
SELECT DISTINCT ON (msg_partition, msg_offset) * FROM delivered_markets
