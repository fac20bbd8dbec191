WITH loads AS (
    SELECT *, (symbol, name, list_sort(map_entries(platforms))) AS content
    FROM catalog_history
    WHERE gecko_id IS NOT NULL
    QUALIFY doc_id = max(doc_id) OVER (PARTITION BY gecko_id, loaded_at)
), starts AS (
    SELECT *, row_number() OVER coin AS load_no, count(*) OVER (PARTITION BY gecko_id) AS all_loads
    FROM loads
    WINDOW coin AS (PARTITION BY gecko_id ORDER BY loaded_at)
    QUALIFY content IS DISTINCT FROM lag(content) OVER coin
)
SELECT
    gecko_id,
    (row_number() OVER versions)::INTEGER AS version_no,
    symbol, name, platforms,
    loaded_at AS valid_from,
    lead(loaded_at) OVER versions AS valid_to,
    coalesce(lead(load_no) OVER versions, all_loads + 1) - load_no AS loads
FROM starts
WINDOW versions AS (PARTITION BY gecko_id ORDER BY loaded_at)
