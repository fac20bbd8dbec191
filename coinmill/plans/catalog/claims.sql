-- The distinct cleaned contracts of each coin in a relation of catalog entries.
SELECT DISTINCT
    trim(pair.key, ' ') AS platform, lower(trim(pair.value, ' ')) AS address, gecko_id
FROM (SELECT gecko_id, unnest(map_entries(platforms)) AS pair FROM $relation)
WHERE gecko_id IS NOT NULL AND platform <> '' AND address <> ''
