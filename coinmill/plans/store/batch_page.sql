-- uses: requested_ids, latest_snapshots
SELECT
    run_id, batch_no,
    row_number() OVER (
        PARTITION BY run_id, batch_no ORDER BY nullif(market_cap, 'NaN') DESC NULLS LAST, gecko_id
    )::INTEGER AS place,
    gecko_id, market_cap, current_price, last_updated
FROM (SELECT DISTINCT run_id, batch_no, gecko_id FROM requested_ids)
JOIN latest_snapshots USING (gecko_id)
QUALIFY place <= 50
