-- uses: daily_returns
WITH days AS (
    SELECT
        utc_day,
        count(weight) AS members,
        coalesce(sum(weight * daily_return) / sum(weight), 0) AS index_return
    FROM (
        SELECT *, if(isfinite(previous_cap) AND previous_cap > 0, previous_cap, NULL) AS weight
        FROM daily_returns
    )
    GROUP BY utc_day
)
SELECT *, 1000 * product(1 + index_return) OVER (ORDER BY utc_day) AS index_level FROM days
