-- uses: with_metrics(market_history)
SELECT
    doc_id, gecko_id, timezone('UTC', last_updated)::DATE AS utc_day,
    days_from_ath, days_from_atl, circulating_movement
FROM with_metrics
