-- Going down a day's coins, the factor is that of the first one which needs no capping.
-- uses: closes
WITH candidates AS (
    SELECT
        utc_day, gecko_id, market_cap,
        market_cap / sum(market_cap) OVER one_day AS raw_weight,
        count(*) OVER one_day AS coins,
        row_number() OVER downwards AS place,
        (1 - 0.05 * (place - 1))
            / sum(market_cap) OVER (downwards ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
            AS factor
    FROM closes
    WHERE isfinite(market_cap) AND market_cap > 0
    WINDOW
        one_day AS (PARTITION BY utc_day),
        downwards AS (PARTITION BY utc_day ORDER BY market_cap DESC, gecko_id)
)
SELECT
    utc_day, gecko_id, market_cap, raw_weight,
    CASE WHEN coins <= 20 THEN 1 / coins ELSE least(
        0.05,
        market_cap
            * arg_min(factor, place) FILTER (factor * market_cap <= 0.05) OVER (PARTITION BY utc_day)
    ) END AS weight
FROM candidates
