WITH supplies AS (
    SELECT gecko_id, last_updated, arg_max(circulating_supply, doc_id)::DOUBLE AS supply
    FROM market_history
    WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
        AND isfinite(circulating_supply) AND circulating_supply > 0
    GROUP BY ALL
)
SELECT
    gecko_id, last_updated,
    lag(last_updated) OVER coin AS previous_at,
    lag(supply) OVER coin AS old_supply,
    supply AS new_supply,
    new_supply / old_supply - 1 AS change_share,
    if(change_share > 0, 'unlock', 'burn') AS change_kind
FROM supplies
WINDOW coin AS (PARTITION BY gecko_id ORDER BY last_updated)
QUALIFY abs(change_share) > 0.05
