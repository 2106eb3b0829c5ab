-- The mean readings of each city and date.
SELECT city, obs_date, count(*) AS readings, avg(temp_c) AS temp_c, avg(precip_mm) AS precip_mm
FROM (SELECT city, unnest(weather, recursive := true) FROM stores)
WHERE city IS NOT NULL AND obs_date IS NOT NULL GROUP BY city, obs_date
