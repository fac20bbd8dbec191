-- Each coin's newest stored snapshot.
SELECT * FROM market_history
WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY gecko_id ORDER BY last_updated DESC, doc_id DESC) = 1
