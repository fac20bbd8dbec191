-- The closes with the price and cap of the previous calendar day, if the coin has a close on it.
-- uses: closes
SELECT
    today.*,
    earlier.close_price AS previous_price,
    earlier.market_cap AS previous_cap,
    today.close_price / earlier.close_price - 1 AS daily_return
FROM closes AS today
LEFT JOIN closes AS earlier
    ON earlier.gecko_id = today.gecko_id AND earlier.utc_day = today.utc_day - 1
