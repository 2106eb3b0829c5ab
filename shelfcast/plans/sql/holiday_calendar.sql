-- The first entry of each date in a store's holiday list. A flag is set unless it is 0.
SELECT store_id, cal_date, cal_year, cal_month, cal_day, weekday,
       COLUMNS('^(holiday|before_holiday|in_.*)$') IS DISTINCT FROM 0
FROM (
    SELECT store_id, generate_subscripts(holidays, 1) AS place, unnest(holidays, recursive := true) FROM stores
)
WHERE cal_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, cal_date ORDER BY place) = 1
