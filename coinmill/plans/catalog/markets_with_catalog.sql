SELECT
    quote.doc_id, quote.gecko_id, last_updated, current_price,
    entry.doc_id AS catalog_doc_id,
    entry.symbol AS catalog_symbol,
    entry.name AS catalog_name,
    cardinality(platforms)::INTEGER AS platform_count
FROM market_history AS quote
LEFT JOIN catalog_history AS entry
    ON entry.gecko_id = quote.gecko_id AND entry.loaded_at <= last_updated
QUALIFY row_number() OVER (
    PARTITION BY quote.doc_id ORDER BY entry.loaded_at DESC, entry.doc_id DESC
) = 1
