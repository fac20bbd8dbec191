-- uses: catalog_fields(message_objects)
SELECT topic, msg_partition, msg_offset, doc IS NOT NULL AS is_object, gecko_id, symbol, name
FROM catalog_fields
WHERE topic IN ('markets', 'lists')
