-- uses: run_catalogs, response_elements
SELECT run_id, pos, pos // 50 AS batch_no, id AS gecko_id
FROM response_elements
WHERE id IS NOT NULL
    AND response_id IN (SELECT response_id FROM run_catalogs WHERE crawler = 'markets')
