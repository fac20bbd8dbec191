WITH figures AS (
    SELECT
        doc_id, gecko_id, ath_date, atl_date, last_updated, loaded_at,
        nullif(COLUMNS('price$|volume$|_24h$|supply$|^ath$|^atl$')::DOUBLE, 'NaN')
    FROM market_history
), checks AS (
    SELECT
        doc_id,
        unnest([
            if(coalesce(gecko_id, '') = '' OR last_updated IS NULL, 'no_key', NULL),
            if(current_price <= 0, 'price_not_positive', NULL),
            if(total_volume < 0, 'negative_volume', NULL),
            if(low_24h > high_24h, 'low_above_high', NULL),
            if(current_price < low_24h OR current_price > high_24h, 'price_outside_range', NULL),
            if(current_price > ath, 'price_above_ath', NULL),
            if(current_price < atl, 'price_below_atl', NULL),
            if(atl < 0, 'negative_atl', NULL),
            if(circulating_supply > max_supply, 'supply_above_max', NULL),
            if(ath_date > last_updated OR atl_date > last_updated, 'extreme_in_future', NULL),
            if(last_updated > loaded_at, 'quote_after_load', NULL)
        ]) AS rule_name,
        gecko_id
    FROM figures
)
SELECT * FROM checks WHERE rule_name IS NOT NULL
