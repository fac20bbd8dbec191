-- The delivered messages of the markets topic.
-- uses: message_objects
SELECT msg_partition, msg_offset, msg_time, doc FROM message_objects WHERE topic = 'markets'
