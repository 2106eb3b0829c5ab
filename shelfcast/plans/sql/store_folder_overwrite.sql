-- The current rows of the forecast stores that have any, and the known rows of all other stores.
WITH renewed AS (
    SELECT * FROM assortment WHERE edition = 'current' AND store_id IN (SELECT store_id FROM stores WHERE forecast_on)
)
SELECT * REPLACE (nullif(item_class, '') AS item_class, nullif(item_name, '') AS item_name)
FROM (
    SELECT * FROM renewed
    UNION ALL SELECT * FROM assortment WHERE edition = 'known' AND store_id NOT IN (SELECT store_id FROM renewed)
)
