-- The first object for each id in the catalog that the lists crawler got in each run.
-- uses: run_catalogs, response_elements
SELECT run_id, id, element AS doc
FROM response_elements
WHERE id IS NOT NULL
    AND response_id IN (SELECT response_id FROM run_catalogs WHERE crawler = 'lists')
QUALIFY pos = min(pos) OVER (PARTITION BY run_id, id)
