-- Each coin's last quote of every UTC day.
-- uses: quotes
SELECT *, current_price AS close_price FROM quotes
QUALIFY row_number() OVER (PARTITION BY gecko_id, utc_day ORDER BY last_updated DESC) = 1
