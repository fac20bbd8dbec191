-- uses: response_elements
SELECT
    endpoint,
    member.key AS field_name,
    CASE
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN member.type = 'VARCHAR' THEN 'string'
        ELSE lower(member.type)
    END AS json_type,
    count(DISTINCT (response_id, pos)) AS elements,
    min(fetched_at) AS first_seen,
    max(fetched_at) AS last_seen,
    member.key IN ('id', 'symbol', 'name') OR CASE endpoint
        WHEN 'coins/list' THEN member.key = 'platforms'
        ELSE member.key IN (
            'current_price', 'market_cap', 'market_cap_rank', 'fully_diluted_valuation',
            'total_volume', 'high_24h', 'low_24h', 'price_change_24h',
            'price_change_percentage_24h', 'circulating_supply', 'total_supply', 'max_supply',
            'ath', 'ath_change_percentage', 'ath_date', 'atl', 'atl_change_percentage', 'atl_date',
            'last_updated'
        )
    END AS is_known
FROM response_elements, LATERAL json_each(element) AS member
WHERE is_object AND endpoint IN ('coins/list', 'coins/markets')
GROUP BY ALL
