-- The planning stores' past promotions with their season.
SELECT *, (2 * month(date_begin) - 1 + (day(date_begin) >= 16)::int)::int AS season
FROM past_promos WHERE store_id IN (SELECT store_id FROM stores WHERE planning_pos IS NOT NULL)
