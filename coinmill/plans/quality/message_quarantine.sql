-- uses: stored_markets(wire_markets(distinct_messages))
WITH marked AS (
    SELECT
        *,
        [key FOR key IN json_keys(doc) IF json_type(doc -> key) <> 'NULL'] AS filled,
        [
            key FOR key IN json_keys(doc)
            IF json_type(doc -> key) NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        ] AS not_numbers
    FROM stored_markets
    WHERE topic IN ('markets', 'lists')
)
SELECT
    topic, msg_partition, msg_offset,
    CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
        WHEN text IS NULL THEN 'bad_encoding'
        WHEN NOT is_json THEN 'not_json'
        WHEN doc IS NULL THEN 'not_object'
        WHEN json_type(doc, 'gecko_id') IS DISTINCT FROM 'VARCHAR' OR gecko_id = '' THEN 'no_id'
        WHEN topic = 'lists'
            THEN CASE WHEN json_type(doc, 'platforms') NOT IN ('OBJECT', 'NULL') THEN 'bad_type' END
        WHEN 'market_cap_rank' IN filled AND market_cap_rank IS NULL OR not_numbers && [
            'current_price', 'market_cap', 'fully_diluted_valuation', 'total_volume', 'high_24h',
            'low_24h', 'price_change_24h', 'price_change_percentage_24h', 'circulating_supply',
            'total_supply', 'max_supply', 'ath', 'ath_change_percentage', 'atl',
            'atl_change_percentage'
        ] THEN 'bad_type'
        WHEN 'ath_date' IN filled AND ath_date IS NULL
            OR 'atl_date' IN filled AND atl_date IS NULL
            OR 'last_updated' IN filled AND last_updated IS NULL THEN 'bad_date'
    END AS reason,
    octet_length(msg_value)::INTEGER AS value_bytes
FROM marked
WHERE reason IS NOT NULL
