-- uses: daily_returns, cap_weighted_index
WITH fits AS (
    SELECT
        gecko_id,
        count(*)::INTEGER AS days_used,
        count(DISTINCT index_return) > 1 AS market_moves,
        count(DISTINCT daily_return) > 1 AS coin_moves,
        regr_slope(daily_return, index_return) AS slope,
        regr_intercept(daily_return, index_return) AS intercept,
        corr(daily_return, index_return) AS pearson
    FROM daily_returns JOIN cap_weighted_index USING (utc_day)
    WHERE daily_return IS NOT NULL AND members > 0
    GROUP BY gecko_id
)
SELECT
    gecko_id, days_used,
    if(market_moves, slope, NULL) AS beta,
    if(market_moves, intercept, NULL) AS alpha,
    if(market_moves AND coin_moves, pearson, NULL) AS correlation
FROM fits
WHERE days_used >= 10
