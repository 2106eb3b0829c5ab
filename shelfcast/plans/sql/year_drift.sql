-- Each item's relative level per year, and the latest year's level over it.
WITH relatives AS (
    SELECT *, cell / nullif(avg(cell) OVER (PARTITION BY store_id, item_id), 0) AS share FROM {{yearly_cells}}
),
seasons AS (SELECT item_id, begin_year, season, avg(share) AS mean FROM relatives GROUP BY ALL),
years AS (SELECT item_id, begin_year, avg(mean) AS year_level FROM seasons WHERE season != 24 GROUP BY ALL)
SELECT *, coalesce(last_value(year_level IGNORE NULLS) OVER all_years / nullif(year_level, 0), 1) AS coef
FROM years
WINDOW all_years AS (PARTITION BY item_id ORDER BY begin_year ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
