SELECT
    doc_id, gecko_id, atl AS stored_atl,
    CASE outcome
        WHEN 'intact' THEN atl
        WHEN 'repaired' THEN current_price / (1 + atl_change_percentage / 100)
    END AS atl,
    outcome
FROM (
    SELECT
        *,
        CASE
            WHEN (isfinite(atl) AND atl = ath_change_percentage) IS NOT TRUE THEN 'intact'
            WHEN isfinite(current_price) AND current_price > 0
                AND isfinite(atl_change_percentage) AND atl_change_percentage > -100 THEN 'repaired'
            ELSE 'lost'
        END AS outcome
    FROM market_history
)
