-- Every delivered catalog message, decoded, after its position and time.
-- uses: catalog_fields(message_objects)
SELECT msg_partition, msg_offset, msg_time, gecko_id, symbol, name, platforms
FROM catalog_fields
WHERE topic = 'lists'
