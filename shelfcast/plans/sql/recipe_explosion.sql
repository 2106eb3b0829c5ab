-- List every path that repeats no id, and total those that end in a final item.
WITH RECURSIVE links AS (
    SELECT * FROM item_links
    WHERE link_kind = 'catalog' AND catalog_type = 1 AND store_id IS NOT NULL AND replacement_coeff IS NOT NULL
),
walks(store_id, entity_id, item_id, seen, coeff) AS (
    SELECT store_id, entity_id, item_id, [entity_id, item_id], replacement_coeff FROM links WHERE entity_id != item_id
    UNION ALL
    SELECT w.store_id, w.entity_id, l.item_id, list_append(seen, l.item_id), coeff * replacement_coeff
    FROM walks w JOIN links l ON w.store_id = l.store_id AND w.item_id = l.entity_id
    WHERE NOT list_contains(seen, l.item_id)
)
SELECT w.store_id, w.entity_id, w.item_id,
       count(*) AS paths, max(len(seen) - 1)::int AS max_hops, sum(coeff) AS total_coeff
FROM walks w ANTI JOIN links l ON w.store_id = l.store_id AND w.item_id = l.entity_id
GROUP BY ALL
