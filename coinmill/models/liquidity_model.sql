-- uses: closes
SELECT
    utc_day, gecko_id,
    ln(market_cap) AS log_cap,
    ln(total_volume::DOUBLE) AS log_volume,
    regr_slope(log_volume, log_cap) OVER one_day AS slope,
    regr_intercept(log_volume, log_cap) OVER one_day AS intercept,
    intercept + slope * log_cap AS expected_log_volume,
    exp(log_volume - expected_log_volume) AS volume_ratio
FROM closes
WHERE isfinite(market_cap) AND market_cap > 0 AND isfinite(total_volume) AND total_volume > 0
WINDOW one_day AS (PARTITION BY utc_day)
QUALIFY count(*) OVER one_day >= 10 AND count(DISTINCT market_cap) OVER one_day > 1
