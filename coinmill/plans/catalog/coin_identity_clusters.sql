-- uses: claims(catalog_history)
WITH RECURSIVE reach(gecko_id, other_id) AS (
    SELECT DISTINCT gecko_id, gecko_id FROM catalog_history WHERE gecko_id IS NOT NULL
    UNION
    SELECT reach.gecko_id, far.gecko_id
    FROM reach
    JOIN claims AS near ON near.gecko_id = other_id
    JOIN claims AS far USING (platform, address)
)
SELECT gecko_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY gecko_id
