-- uses: closes, with_metrics(closes)
WITH measured AS (
    SELECT
        today.utc_day,
        tomorrow.close_price / today.close_price AS ratio,
        unnest(['days_from_ath', 'days_from_atl', 'circulating_movement']) AS metric,
        unnest([days_from_ath, days_from_atl, circulating_movement]) AS value
    FROM with_metrics AS today
    LEFT JOIN closes AS tomorrow
        ON tomorrow.gecko_id = today.gecko_id AND tomorrow.utc_day = today.utc_day + 1
),
sorted AS (
    SELECT
        metric,
        utc_day,
        (1 + 5 * (rank() OVER (one_day ORDER BY value) - 1) // count(*) OVER one_day)::INTEGER AS fifth,
        CASE WHEN ratio BETWEEN 0.25 AND 4 THEN ratio END AS ratio
    FROM measured
    WHERE isfinite(value) AND value >= 0
    WINDOW one_day AS (PARTITION BY metric, utc_day)
)
SELECT *, product(growth) OVER (PARTITION BY metric, fifth ORDER BY utc_day) AS wealth
FROM (
    SELECT
        metric, utc_day, fifth,
        count(*) AS coins, count(ratio) AS priced_coins, coalesce(avg(ratio), 1) AS growth
    FROM sorted
    GROUP BY ALL
)
