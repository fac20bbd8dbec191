-- uses: admitted_runs, catalog_project, with_metrics(stored_markets(market_project))
SELECT 'markets' AS dataset, * EXCLUDE (run_id, batch_no, pos)
FROM with_metrics SEMI JOIN admitted_runs USING (run_id)
UNION ALL BY NAME
SELECT 'lists' AS dataset, * EXCLUDE (run_id, pos)
FROM catalog_project SEMI JOIN admitted_runs USING (run_id)
