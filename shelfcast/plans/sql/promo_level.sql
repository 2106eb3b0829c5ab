-- The mean corrected cell of each store and item.
SELECT store_id, item_id, count(*) AS cells, avg(cell) AS promo_level FROM {{corrected_cells}} GROUP BY ALL
