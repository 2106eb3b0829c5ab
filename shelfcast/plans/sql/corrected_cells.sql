-- The yearly cells at the level of the latest year.
SELECT store_id, item_id, season, cell * coalesce(coef, 1) AS cell
FROM {{yearly_cells}} LEFT JOIN {{year_drift}} USING (item_id, begin_year)
