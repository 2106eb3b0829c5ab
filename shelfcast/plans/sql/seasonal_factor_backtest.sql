-- Levels and factors from the promotions before 2020, tried on the later ones.
WITH earlier AS (SELECT * FROM past_promos WHERE date_begin < DATE '2020-01-01'),
later AS (SELECT * FROM {{planning_promos}} WHERE date_begin >= DATE '2020-01-01')
SELECT * FROM (
    WITH past_promos AS (SELECT * FROM earlier)
    SELECT item_id, count(*) AS test_promos, avg(abs(qty_mean - promo_level * coalesce(factor, 1))) AS seasonal_mae,
           avg(abs(qty_mean - promo_level)) AS level_mae
    FROM later JOIN {{promo_level}} USING (store_id, item_id) LEFT JOIN {{seasonal_factors}} USING (item_id, season)
    GROUP BY item_id
)
