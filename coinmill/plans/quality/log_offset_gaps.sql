SELECT
    topic, msg_partition,
    lag(msg_offset) OVER offsets + 1 AS first_missing,
    msg_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS lost,
    lag(msg_time) OVER offsets AS time_before,
    msg_time AS time_after
FROM (SELECT DISTINCT topic, msg_partition, msg_offset, msg_time FROM message_log)
WINDOW offsets AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
QUALIFY lost > 0
