-- One priced snapshot per coin and instant.
SELECT *, timezone('UTC', last_updated)::DATE AS utc_day
FROM market_history
WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
    AND isfinite(current_price) AND current_price > 0
QUALIFY row_number() OVER (PARTITION BY gecko_id, last_updated ORDER BY doc_id DESC) = 1
