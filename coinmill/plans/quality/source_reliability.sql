-- uses: compared_sources
SELECT
    *,
    CASE
        WHEN 2 * stale > prices THEN 'stuck'
        WHEN compared = 0 THEN 'unchecked'
        WHEN 2 * off > compared THEN 'mispriced'
        ELSE 'sound'
    END AS verdict
FROM (
    SELECT
        base_url, count(*) AS prices, count(*) - count(vote) AS stale,
        count(off) AS compared, count(*) FILTER (off) AS off
    FROM compared_sources
    GROUP BY ALL
)
