SELECT topic, msg_partition, msg_offset, try(decode(msg_value)) AS message
FROM message_log
WHERE topic IN ('markets', 'lists')
