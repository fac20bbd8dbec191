SELECT
    gecko_id,
    count(listed_at) AS catalog_rows,
    count(*) - catalog_rows AS market_rows,
    min(listed_at) AS first_listed_at,
    max(listed_at) AS last_listed_at,
    max(last_updated) AS last_quote_at,
    CASE
        WHEN market_rows = 0 THEN 'catalog_only'
        WHEN catalog_rows = 0 THEN 'markets_only'
        ELSE 'both'
    END AS coverage
FROM (
    SELECT gecko_id, loaded_at AS listed_at FROM catalog_history
    UNION ALL BY NAME
    SELECT gecko_id, last_updated FROM market_history
)
WHERE gecko_id IS NOT NULL
GROUP BY gecko_id
