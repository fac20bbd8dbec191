-- uses: batch_assign
SELECT run_id, batch_no, count(*)::INTEGER AS id_count, string_agg(gecko_id, ',' ORDER BY pos) AS ids
FROM batch_assign
GROUP BY ALL
