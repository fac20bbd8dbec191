-- uses: logged_markets, with_metrics(market_history)
WITH versions AS (
    SELECT * FROM with_metrics UNION ALL BY NAME SELECT * FROM logged_markets
)
SELECT
    * EXCLUDE (doc_id, loaded_at, msg_partition, msg_offset, msg_time),
    CASE
        WHEN doc_id IS NOT NULL THEN 'kept'
        WHEN count(doc_id) OVER quote > 0 THEN 'replaced'
        ELSE 'inserted'
    END AS outcome
FROM versions
WHERE gecko_id IS NOT NULL AND last_updated IS NOT NULL
WINDOW quote AS (PARTITION BY gecko_id, last_updated)
QUALIFY row_number() OVER (
    quote ORDER BY msg_time DESC NULLS LAST, msg_partition DESC, msg_offset DESC, doc_id DESC
) = 1
