SELECT
    topic, msg_partition,
    count(DISTINCT msg_offset) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset
FROM message_log
WHERE topic IN ('markets', 'lists')
GROUP BY ALL
