-- uses: catalog_fields(distinct_messages)
SELECT
    topic, msg_partition, msg_offset, msg_time,
    octet_length(msg_value)::INTEGER AS value_bytes, gecko_id, symbol, name
FROM catalog_fields
WHERE topic IN ('markets', 'lists')
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY msg_time, msg_partition, msg_offset) <= 5
