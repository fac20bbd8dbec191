-- uses: batch_id_list
SELECT
    batch_id_list.*,
    base_url || 'coins/markets?vs_currency=usd&ids=' || ids
        || '&order=market_cap_desc&per_page=50&page=1&sparkline=False&locale=en' AS url
FROM batch_id_list JOIN crawl_runs USING (run_id)
