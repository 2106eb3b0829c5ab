-- The pairs that only one edition lists, or that the two first list under different classes.
WITH firsts AS (
    SELECT * FROM assortment QUALIFY row_number() OVER (PARTITION BY edition, store_id, item_id ORDER BY seq) = 1
)
SELECT store_id, item_id,
       CASE WHEN k.seq IS NULL THEN 'new' WHEN c.seq IS NULL THEN 'delisted' ELSE 'reclassified' END AS change_kind,
       k.item_class AS known_class, c.item_class AS current_class
FROM (SELECT * FROM firsts WHERE edition = 'known') k
FULL JOIN (SELECT * FROM firsts WHERE edition = 'current') c USING (store_id, item_id)
WHERE k.seq IS NULL OR c.seq IS NULL OR k.item_class IS DISTINCT FROM c.item_class
