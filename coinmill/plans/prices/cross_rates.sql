-- uses: quotes
WITH chosen AS (
    SELECT gecko_id AS base_id FROM quotes GROUP BY gecko_id ORDER BY count(*) DESC, gecko_id LIMIT 1
),
base AS (
    SELECT last_updated AS quoted_at, current_price AS price
    FROM quotes
    WHERE gecko_id = (FROM chosen)
)
SELECT
    gecko_id,
    last_updated,
    (FROM chosen) AS base_id,
    CASE WHEN quoted_at >= last_updated - INTERVAL 24 HOURS THEN quoted_at END AS base_at,
    CASE WHEN base_at IS NOT NULL THEN price END AS base_price,
    current_price / base_price AS price_in_base,
    market_cap / base_price AS cap_in_base,
    total_volume::DOUBLE / base_price AS volume_in_base
FROM quotes ASOF LEFT JOIN base ON last_updated >= quoted_at
