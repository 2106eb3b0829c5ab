-- Regression of each city and class's daily sales on the temperature.
SELECT city, item_class, count(*) AS day_count,
       CASE WHEN min(temp_c) < max(temp_c) THEN regr_slope(total, temp_c) END AS slope,
       CASE WHEN min(temp_c) < max(temp_c) AND min(total) < max(total) THEN corr(total, temp_c) END AS correlation
FROM (
    SELECT city, item_class, sale_date AS obs_date, sum(coalesce(qty, 0)) AS total
    FROM daily_sales JOIN stores USING (store_id) JOIN {{item_master}} USING (item_id)
    WHERE channel = 'till' AND item_class IS NOT NULL GROUP BY ALL
)
JOIN {{city_weather_history}} USING (city, obs_date)
WHERE temp_c IS NOT NULL GROUP BY city, item_class HAVING count(*) >= 30
