-- Each campaign over all planning stores.
SELECT item_id, date_begin, count(*) AS store_count, sum(qty_mean) AS qty_sum,
       avg(price_before) AS price_before, avg(price_promo) AS price_promo, sum(qty_mean) = 0 AS is_dead
FROM {{planning_promos}} GROUP BY item_id, date_begin
