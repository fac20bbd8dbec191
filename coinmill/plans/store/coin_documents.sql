-- uses: current_entries, with_metrics(latest_snapshots), daily_candles
SELECT gecko_id, symbol, name, platforms, latest, coalesce(candles, []) AS candles
FROM (SELECT gecko_id FROM catalog_history UNION SELECT gecko_id FROM market_history)
LEFT JOIN current_entries USING (gecko_id)
LEFT JOIN (
    SELECT
        gecko_id,
        struct_pack(
            last_updated, current_price, market_cap, total_volume,
            days_from_ath, days_from_atl, circulating_movement
        ) AS latest
    FROM with_metrics
) USING (gecko_id)
LEFT JOIN (
    SELECT
        gecko_id,
        list(
            struct_pack(utc_day, open_price, high_price, low_price, close_price) ORDER BY utc_day
        ) AS candles
    FROM daily_candles
    GROUP BY gecko_id
) USING (gecko_id)
WHERE gecko_id IS NOT NULL
