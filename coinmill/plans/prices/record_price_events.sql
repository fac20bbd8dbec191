-- uses: quotes
WITH records AS (
    SELECT
        gecko_id, last_updated, utc_day,
        CASE
            WHEN current_price > max(current_price) OVER earlier THEN 'high'
            WHEN current_price < min(current_price) OVER earlier THEN 'low'
        END AS record_kind,
        current_price,
        if(record_kind = 'high', max(current_price) OVER earlier, min(current_price) OVER earlier)
            AS previous_record
    FROM quotes
    WINDOW earlier AS (
        PARTITION BY gecko_id ORDER BY last_updated ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), firsts AS (
    SELECT
        gecko_id, current_price AS previous_record,
        min(last_updated) AS previous_record_at, min(utc_day) AS record_day
    FROM quotes
    GROUP BY ALL
)
SELECT
    records.* EXCLUDE (utc_day), previous_record_at,
    (utc_day - record_day)::INTEGER AS days_since_record
FROM records JOIN firsts USING (gecko_id, previous_record)
WHERE record_kind IS NOT NULL
