-- The catalog fields of the JSON objects `doc` in a relation.
SELECT
    *,
    doc ->> 'gecko_id' AS gecko_id,
    doc ->> 'symbol' AS symbol,
    doc ->> 'name' AS name,
    CASE WHEN json_type(doc, 'platforms') = 'OBJECT'
        THEN json_transform(doc -> 'platforms', '"MAP(VARCHAR, VARCHAR)"') END AS platforms
FROM $relation
