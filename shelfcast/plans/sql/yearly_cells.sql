-- Mean daily sales per store, item, year and season.
SELECT store_id, item_id, year(date_begin)::int AS begin_year, season, avg(qty_mean) AS cell
FROM {{live_promos}} GROUP BY ALL
