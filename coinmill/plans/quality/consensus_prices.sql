-- uses: compared_sources
SELECT
    gecko_id, hour_start, count(*) AS sources, votes, consensus_price,
    count(*) FILTER (off) AS dissenters
FROM compared_sources
GROUP BY ALL
