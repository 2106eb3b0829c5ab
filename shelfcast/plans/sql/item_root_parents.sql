-- Walk up from each child, link by link, until an id has no parent or comes up again.
WITH RECURSIVE parents AS {{direct_parents}},
walks(item_id, reached, seen) AS (
    SELECT item_id, parent_id, [item_id] FROM parents
    UNION ALL
    SELECT w.item_id, p.parent_id, list_append(seen, reached)
    FROM walks w JOIN parents p ON reached = p.item_id WHERE NOT list_contains(seen, reached)
)
SELECT item_id, reached AS root_id, len(seen)::int AS hops, reached IS NULL AS cyclic
FROM parents LEFT JOIN (SELECT * FROM walks WHERE reached NOT IN (SELECT item_id FROM parents)) USING (item_id)
