-- uses: logged_markets, logged_lists
SELECT
    market.msg_partition, market.msg_offset, market.gecko_id, market.msg_time, current_price,
    entry.msg_partition AS list_partition,
    entry.msg_offset AS list_offset,
    entry.msg_time AS list_time,
    entry.name AS catalog_name
FROM logged_markets AS market
LEFT JOIN logged_lists AS entry
    ON entry.gecko_id = market.gecko_id
    AND entry.msg_time BETWEEN market.msg_time - INTERVAL 24 HOURS AND market.msg_time
WHERE market.gecko_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market.msg_partition, market.msg_offset
    ORDER BY entry.msg_time DESC, entry.msg_partition DESC, entry.msg_offset DESC
) = 1
