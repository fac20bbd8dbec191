-- The market messages that have a coin, a time and a usable price.
-- uses: logged_markets
SELECT * FROM logged_markets
WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
    AND isfinite(current_price) AND current_price > 0
