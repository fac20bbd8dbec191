-- uses: wire_markets(market_objects)
SELECT * EXCLUDE (msg_time, doc) FROM wire_markets
