-- Every id that a known run asks for.
-- uses: batch_assign
SELECT * FROM batch_assign SEMI JOIN crawl_runs USING (run_id)
