SELECT
    gecko_id,
    lag(last_updated) OVER (PARTITION BY gecko_id ORDER BY last_updated) AS gap_start,
    last_updated AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 3600e6 AS gap_hours,
    (timezone('UTC', gap_end)::DATE - timezone('UTC', gap_start)::DATE - 1)::INTEGER AS missing_days
FROM (SELECT DISTINCT gecko_id, last_updated FROM market_history)
WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
QUALIFY gap_hours > 24
