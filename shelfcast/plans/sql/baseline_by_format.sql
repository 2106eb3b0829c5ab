-- The planning stores' regular demand, averaged by format.
SELECT store_format, item_id, count(*) AS store_count, avg(regular_mean) AS regular_mean
FROM {{baseline_demand}} JOIN stores USING (store_id)
WHERE planning_pos IS NOT NULL AND store_format IS NOT NULL GROUP BY store_format, item_id
