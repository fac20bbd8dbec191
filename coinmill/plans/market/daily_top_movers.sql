-- uses: daily_returns
SELECT
    utc_day,
    if(daily_return > 0, 'gainer', 'loser') AS side,
    row_number() OVER (
        PARTITION BY utc_day, side ORDER BY abs(daily_return) DESC, gecko_id
    )::INTEGER AS place,
    gecko_id, previous_price, close_price, daily_return
FROM daily_returns
WHERE daily_return <> 0
QUALIFY place <= 10
