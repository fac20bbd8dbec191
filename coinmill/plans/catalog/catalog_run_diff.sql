-- uses: run_catalogs, catalog_fields(catalog_objects)
WITH steps AS (
    SELECT
        run_id,
        lag(run_id) OVER (PARTITION BY base_url ORDER BY started_at, run_id) AS previous_run_id
    FROM crawl_runs
    WHERE run_id IN (SELECT run_id FROM run_catalogs WHERE crawler = 'lists')
    QUALIFY previous_run_id IS NOT NULL
), entries AS (
    SELECT run_id AS side, id, name, (symbol, name, list_sort(map_entries(platforms))) AS content
    FROM catalog_fields
)
SELECT
    run_id, id AS gecko_id, previous_run_id,
    CASE
        WHEN earlier.side IS NULL THEN 'listed'
        WHEN later.side IS NULL THEN 'delisted'
        ELSE 'changed'
    END AS change_kind,
    earlier.name AS old_name,
    later.name AS new_name
FROM (SELECT * FROM steps JOIN entries ON side = previous_run_id) AS earlier
FULL JOIN (SELECT * FROM steps JOIN entries ON side = run_id) AS later
    USING (run_id, previous_run_id, id)
WHERE earlier.content IS DISTINCT FROM later.content
