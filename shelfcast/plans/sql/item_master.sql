-- Each item's current row from the first planning store that lists it.
SELECT item_id, item_class, item_name, store_id AS source_store_id
FROM assortment JOIN stores USING (store_id)
WHERE edition = 'current' AND planning_pos IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY planning_pos, seq) = 1
