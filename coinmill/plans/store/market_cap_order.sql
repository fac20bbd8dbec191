-- uses: latest_snapshots
SELECT
    gecko_id,
    row_number() OVER (ORDER BY nullif(market_cap, 'NaN') DESC NULLS LAST, gecko_id) AS place,
    (place + 49) // 50 AS page_no,
    name, market_cap, current_price, market_cap_rank
FROM latest_snapshots
