SELECT
    gecko_id,
    any_value(
        COLUMNS(* EXCLUDE (doc_id, gecko_id, loaded_at))
        ORDER BY last_updated DESC NULLS LAST, doc_id DESC
    )
FROM (SELECT * REPLACE (nullif(symbol, '') AS symbol, nullif(name, '') AS name) FROM market_history)
WHERE gecko_id IS NOT NULL
GROUP BY gecko_id
