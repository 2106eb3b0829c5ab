-- Each item and type's own factors, with the item's class coefficients in the gaps.
WITH relatives AS (
    SELECT *, cell / nullif(avg(cell) OVER (PARTITION BY store_id, item_id, promo_type), 0) AS share
    FROM {{typed_cells}}
),
own AS (
    SELECT item_id, promo_type, season,
           avg(share) / nullif(avg(avg(share)) OVER (PARTITION BY item_id, promo_type), 0) AS factor
    FROM relatives GROUP BY item_id, promo_type, season
)
SELECT item_id, promo_type, season, coalesce(factor, class_coeff) AS factor
FROM (SELECT *, unnest(range(1, 25))::int AS season FROM (SELECT DISTINCT item_id, promo_type FROM own))
LEFT JOIN own USING (item_id, promo_type, season)
LEFT JOIN {{item_master}} USING (item_id)
LEFT JOIN {{class_season_curve}} USING (item_class, season)
