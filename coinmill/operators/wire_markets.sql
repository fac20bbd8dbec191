-- The market fields of the JSON objects `doc` in a relation, in the types they are sent in.
SELECT
    * EXCLUDE (number),
    doc ->> 'gecko_id' AS gecko_id,
    doc ->> 'symbol' AS symbol,
    doc ->> 'name' AS name,
    number['current_price'] AS current_price,
    number['market_cap'] AS market_cap,
    CASE WHEN json_type(doc, 'market_cap_rank') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(doc ->> 'market_cap_rank' AS INTEGER) END AS market_cap_rank,
    number['fully_diluted_valuation'] AS fully_diluted_valuation,
    number['total_volume'] AS total_volume,
    number['high_24h'] AS high_24h,
    number['low_24h'] AS low_24h,
    number['price_change_24h'] AS price_change_24h,
    number['price_change_percentage_24h'] AS price_change_percentage_24h,
    number['circulating_supply'] AS circulating_supply,
    number['total_supply'] AS total_supply,
    number['max_supply'] AS max_supply,
    number['ath'] AS ath,
    number['ath_change_percentage'] AS ath_change_percentage,
    doc ->> 'ath_date' AS ath_date,
    number['atl'] AS atl,
    number['atl_change_percentage'] AS atl_change_percentage,
    doc ->> 'atl_date' AS atl_date,
    doc ->> 'last_updated' AS last_updated
FROM (
    SELECT
        *,
        map_from_entries([
            (key, (doc ->> key)::DOUBLE) FOR key IN list_distinct(json_keys(doc))
            IF json_type(doc -> key) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        ]) AS number
    FROM $relation
)
