WITH copies AS (
    SELECT
        * EXCLUDE (doc_id, loaded_at),
        min(doc_id) AS doc_id,
        count(*) AS copies,
        min(loaded_at) AS first_loaded_at,
        max(loaded_at) AS last_loaded_at
    FROM market_history
    GROUP BY ALL
)
SELECT market_history.* EXCLUDE (loaded_at), copies, first_loaded_at, last_loaded_at
FROM market_history JOIN copies USING (doc_id)
