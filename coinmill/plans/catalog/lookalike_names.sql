-- Compares all pairs, letter by letter: DuckDB's own edit distance counts bytes.
-- uses: current_entries
WITH names AS (
    SELECT gecko_id, name, lower(trim(name, ' ')) AS plain, length(plain) AS size
    FROM current_entries
    WHERE size >= 5
)
SELECT
    a.gecko_id AS gecko_id_a, b.gecko_id AS gecko_id_b, a.name AS name_a, b.name AS name_b,
    (a.plain <> b.plain)::INTEGER AS distance
FROM names AS a
JOIN names AS b
    ON a.gecko_id < b.gecko_id AND abs(a.size - b.size) <= 1
    AND (left(a.plain, 2) = left(b.plain, 2) OR right(a.plain, 2) = right(b.plain, 2))
WHERE list_bool_or([
    left(a.plain, before) = left(b.plain, before)
    AND right(a.plain, greatest(a.size, b.size) - before - 1)
        = right(b.plain, greatest(a.size, b.size) - before - 1)
    FOR before IN range(greatest(a.size, b.size))
])
