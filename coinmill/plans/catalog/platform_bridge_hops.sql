-- uses: claims(current_entries)
WITH RECURSIVE sizes AS (
    SELECT platform, count(DISTINCT gecko_id) AS coins FROM claims GROUP BY platform
), links AS (
    SELECT DISTINCT near.platform, far.platform AS neighbour
    FROM claims AS near JOIN claims AS far USING (gecko_id)
), walks(platform, hops) AS (
    (SELECT platform, 0 FROM sizes ORDER BY coins DESC, platform LIMIT 1)
    UNION
    SELECT neighbour, hops + 1 FROM walks JOIN links USING (platform)
    WHERE hops < (SELECT count(*) FROM sizes)
), distances AS (
    SELECT platform, min(hops) AS hops FROM walks GROUP BY platform
)
SELECT
    platform, coins, hops,
    (
        SELECT min(closer.platform) FROM distances AS closer JOIN links USING (platform)
        WHERE neighbour = sizes.platform AND closer.hops = distances.hops - 1
    ) AS via_platform
FROM sizes LEFT JOIN distances USING (platform)
