-- uses: market_requests
SELECT run_id, batch_no, url FROM market_requests
