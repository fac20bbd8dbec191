-- uses: logged_markets, current_entries
SELECT
    msg_partition, msg_offset, gecko_id, last_updated, current_price, circulating_movement,
    doc_id IS NOT NULL AS in_catalog, entry.name AS catalog_name, platforms
FROM logged_markets LEFT JOIN current_entries AS entry USING (gecko_id)
WHERE gecko_id IS NOT NULL
