-- uses: closes
WITH falls AS (
    SELECT
        *,
        max(close_price) OVER (PARTITION BY gecko_id ORDER BY utc_day) AS peak,
        1 - close_price / peak AS drawdown
    FROM closes
), worst AS (
    SELECT gecko_id, peak, drawdown, if(drawdown > 0, utc_day, NULL) AS trough_day
    FROM falls
    QUALIFY row_number() OVER (PARTITION BY gecko_id ORDER BY drawdown DESC, utc_day) = 1
)
SELECT
    gecko_id,
    count(*)::INTEGER AS closes,
    drawdown AS max_drawdown,
    min(utc_day) FILTER (drawdown > 0 AND close_price = peak) AS peak_day,
    trough_day,
    min(utc_day) FILTER (utc_day > trough_day AND close_price >= peak) AS recovery_day
FROM worst JOIN closes USING (gecko_id)
GROUP BY gecko_id, drawdown, trough_day
