-- Store 1354's daily curve summed per class and season, over the class's mean sum.
WITH days AS (
    SELECT item_class, DATE '2019-01-01' + (dayofyear - 1) AS curve_date, coalesce(y, 0) AS y
    FROM (SELECT unnest(season_curve, recursive := true) FROM stores WHERE store_id = 1354)
    WHERE item_class IS NOT NULL AND dayofyear IS NOT NULL
)
SELECT item_class, (2 * month(curve_date) - 1 + (day(curve_date) >= 16)::int)::int AS season,
       sum(y) / nullif(avg(sum(y)) OVER (PARTITION BY item_class), 0) AS class_coeff
FROM days GROUP BY item_class, season
