-- Each store's forecast files against 15:00 local time on the run date.
WITH files AS (
    SELECT store_id, modified_at + INTERVAL 3 HOUR AS updated
    FROM {{csv_files}} WHERE feed = 'predictions' AND path_fits
)
SELECT store_id, coalesce(bool_or(forecast_on), false) AS expected, count(updated) AS files,
       count(*) FILTER (updated > TIMESTAMP '2022-09-05 15:00:00') AS fresh_files, max(updated) AS last_updated,
       CASE WHEN count(updated) = 0 THEN 'missing' WHEN fresh_files > 0 THEN 'fresh' ELSE 'stale' END AS status
FROM files FULL JOIN (SELECT * FROM stores WHERE forecast_on) USING (store_id) GROUP BY store_id
