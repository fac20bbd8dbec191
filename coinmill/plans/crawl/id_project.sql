-- uses: batch_assign
SELECT run_id, pos, gecko_id FROM batch_assign
