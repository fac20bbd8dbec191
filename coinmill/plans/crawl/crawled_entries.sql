-- The complete entries of each run's catalog, as message objects.
-- uses: run_catalogs, response_elements
SELECT run_id, pos, json_merge_patch(element, json_object('gecko_id', element -> 'id')) AS doc
FROM response_elements
WHERE is_entry AND response_id IN (SELECT response_id FROM run_catalogs WHERE crawler = 'lists')
