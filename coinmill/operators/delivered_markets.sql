-- Every delivered market message, decoded, after its position and time.
-- uses: with_metrics(stored_markets(wire_markets(market_objects)))
SELECT * EXCLUDE (doc) FROM with_metrics
