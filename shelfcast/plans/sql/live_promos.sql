-- The promotions of listed items in campaigns that sold.
SELECT * FROM {{planning_promos}} WHERE item_id IN (SELECT item_id FROM {{item_master}})
QUALIFY sum(qty_mean) OVER (PARTITION BY item_id, date_begin) != 0
