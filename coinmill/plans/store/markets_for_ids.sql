-- uses: requested_ids
SELECT * EXCLUDE (loaded_at) FROM market_history SEMI JOIN requested_ids USING (gecko_id)
