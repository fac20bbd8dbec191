-- The known runs that have a good ping.
-- uses: typed_responses
SELECT run_id FROM crawl_runs
WHERE run_id IN (SELECT run_id FROM typed_responses WHERE is_good_ping)
