-- Each coin's most recently loaded catalog entry.
SELECT * FROM catalog_history
WHERE gecko_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gecko_id ORDER BY loaded_at DESC, doc_id DESC) = 1
