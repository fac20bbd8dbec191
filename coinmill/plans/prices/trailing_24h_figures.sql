-- uses: quotes
SELECT
    gecko_id, last_updated, current_price,
    count(*) OVER span AS quotes_24h,
    max(current_price) OVER span AS seen_high,
    min(current_price) OVER span AS seen_low,
    last_value(current_price) OVER day_before AS base_price,
    (current_price / base_price - 1) * 100 AS seen_change_percentage,
    high_24h, low_24h, price_change_percentage_24h
FROM quotes
WINDOW
    coin AS (PARTITION BY gecko_id ORDER BY last_updated),
    span AS (coin RANGE INTERVAL 24 HOURS PRECEDING),
    day_before AS (coin RANGE BETWEEN INTERVAL 48 HOURS PRECEDING AND INTERVAL 24 HOURS PRECEDING)
