-- One row per position of the log.
-- uses: message_objects
SELECT DISTINCT ON (topic, msg_partition, msg_offset) * FROM message_objects
