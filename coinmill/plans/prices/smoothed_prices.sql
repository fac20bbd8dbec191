-- uses: quotes
WITH RECURSIVE steps AS (
    SELECT
        gecko_id, last_updated, current_price,
        row_number() OVER coin AS step,
        pow(0.5, (epoch_us(last_updated) - epoch_us(lag(last_updated) OVER coin)) / 86400e6) AS kept
    FROM quotes
    WINDOW coin AS (PARTITION BY gecko_id ORDER BY last_updated)
), smoothed AS (
    SELECT *, current_price AS smoothed_price FROM steps WHERE step = 1
    UNION ALL
    SELECT steps.*, steps.kept * smoothed_price + (1 - steps.kept) * steps.current_price
    FROM smoothed JOIN steps ON steps.gecko_id = smoothed.gecko_id AND steps.step = smoothed.step + 1
)
SELECT gecko_id, last_updated, current_price, smoothed_price FROM smoothed
