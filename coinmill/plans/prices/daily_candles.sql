-- uses: quotes
SELECT
    gecko_id, utc_day,
    first(current_price ORDER BY last_updated) AS open_price,
    max(current_price) AS high_price,
    min(current_price) AS low_price,
    last(current_price ORDER BY last_updated) AS close_price,
    count(*) AS quotes,
    last(market_cap ORDER BY last_updated) AS market_cap,
    last(total_volume ORDER BY last_updated) AS total_volume
FROM quotes
GROUP BY ALL
