-- uses: current_entries, logged_lists
WITH updates AS (
    SELECT * FROM logged_lists
    WHERE gecko_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY gecko_id ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
    ) = 1
)
SELECT gecko_id, symbol, name, platforms, 'kept' AS outcome
FROM current_entries ANTI JOIN updates USING (gecko_id)
UNION ALL
SELECT
    gecko_id, updates.symbol, updates.name, updates.platforms,
    CASE
        WHEN doc_id IS NULL THEN 'inserted'
        WHEN (updates.symbol, updates.name, list_sort(map_entries(updates.platforms)))
            IS NOT DISTINCT FROM (entry.symbol, entry.name, list_sort(map_entries(entry.platforms)))
            THEN 'unchanged'
        ELSE 'updated'
    END
FROM updates LEFT JOIN current_entries AS entry USING (gecko_id)
