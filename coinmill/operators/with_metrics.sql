-- A relation of stored market fields with the three metrics added.
SELECT
    *,
    (timezone('UTC', last_updated)::DATE - timezone('UTC', ath_date)::DATE)::INTEGER AS days_from_ath,
    (timezone('UTC', last_updated)::DATE - timezone('UTC', atl_date)::DATE)::INTEGER AS days_from_atl,
    total_volume::DOUBLE / nullif(current_price, 0) / nullif(circulating_supply::DOUBLE, 0) * 100
        AS circulating_movement
FROM $relation
