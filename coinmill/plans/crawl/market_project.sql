-- uses: wire_markets(crawled_quotes)
SELECT * EXCLUDE (doc) FROM wire_markets
