-- uses: quotes
SELECT
    doc_id, gecko_id, last_updated, current_price,
    (count(*) OVER nearby)::INTEGER AS neighbourhood,
    median(current_price) OVER nearby AS median_price,
    current_price / median_price AS ratio
FROM quotes
WINDOW nearby AS (
    PARTITION BY gecko_id ORDER BY last_updated ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING
)
QUALIFY neighbourhood >= 5 AND ratio NOT BETWEEN 0.25 AND 4
