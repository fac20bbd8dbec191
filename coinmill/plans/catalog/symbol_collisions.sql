-- uses: current_entries, latest_snapshots
SELECT
    gecko_id, ticker,
    count(*) OVER (PARTITION BY ticker) AS coins,
    market_cap,
    row_number() OVER (
        PARTITION BY ticker ORDER BY nullif(market_cap, 'NaN') DESC NULLS LAST, gecko_id
    )::INTEGER AS place
FROM (SELECT gecko_id, lower(trim(symbol, ' ')) AS ticker FROM current_entries)
LEFT JOIN latest_snapshots USING (gecko_id)
WHERE ticker <> ''
QUALIFY coins > 1
