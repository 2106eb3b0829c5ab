-- Ten sweeps of levels from factors and factors from levels.
WITH RECURSIVE fit(sweep, store_id, item_id, season, cell, factor) AS (
    SELECT 0, store_id, item_id, season, avg(qty_mean), 1::double
    FROM {{planning_promos}} GROUP BY store_id, item_id, season HAVING avg(qty_mean) > 0
    UNION ALL
    SELECT sweep + 1, store_id, item_id, season, cell,
           sum(cell) OVER (PARTITION BY item_id, season) / sum(store_level) OVER (PARTITION BY item_id, season)
    FROM (
        SELECT *, sum(cell) OVER series / sum(factor) OVER series AS store_level
        FROM fit WHERE sweep < 10 WINDOW series AS (PARTITION BY store_id, item_id)
    )
)
SELECT item_id, season, count(*) AS cells, min(factor) / avg(min(factor)) OVER (PARTITION BY item_id) AS factor
FROM fit WHERE sweep = 10 GROUP BY item_id, season
