-- Each item's own factors, with its class's coefficients in the gaps.
WITH relatives AS (
    SELECT *, cell / nullif(avg(cell) OVER (PARTITION BY store_id, item_id), 0) AS share FROM {{corrected_cells}}
),
own AS (
    SELECT item_id, season, avg(share) / nullif(avg(avg(share)) OVER (PARTITION BY item_id), 0) AS factor
    FROM relatives GROUP BY item_id, season
)
SELECT item_id, season, coalesce(factor, class_coeff) AS factor
FROM (SELECT *, unnest(range(1, 25))::int AS season FROM (SELECT DISTINCT item_id FROM own))
LEFT JOIN own USING (item_id, season)
LEFT JOIN {{item_master}} USING (item_id)
LEFT JOIN {{class_season_curve}} USING (item_class, season)
