-- uses: daily_returns
SELECT
    gecko_id, utc_day, close_price, daily_return,
    avg(close_price) OVER last_7 AS mean_7d,
    avg(close_price) OVER last_30 AS mean_30d,
    (count(daily_return) OVER last_30)::INTEGER AS returns_30d,
    stddev_samp(daily_return) OVER last_30 AS volatility_30d
FROM daily_returns
WINDOW
    last_7 AS (PARTITION BY gecko_id ORDER BY utc_day RANGE INTERVAL 6 DAYS PRECEDING),
    last_30 AS (PARTITION BY gecko_id ORDER BY utc_day RANGE INTERVAL 29 DAYS PRECEDING)
