-- The mean cell of each store, item and promotion type.
SELECT store_id, item_id, promo_type, count(*) AS cells, avg(cell) AS promo_level FROM {{typed_cells}} GROUP BY ALL
