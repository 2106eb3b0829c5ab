-- Models fitted before 2020, tried on the later points.
WITH all_points AS {{response_points}},
fitted_points AS (SELECT * FROM all_points WHERE date_begin < DATE '2020-01-01')
SELECT item_id, points AS train_points, count(*) AS test_points, alpha,
       avg(abs(y - a - b * x1 - c * x2)) AS model_mae, avg(abs(y - train_mean)) AS naive_mae
FROM {{chosen_ridge_models}}
JOIN (SELECT item_id, avg(y) AS train_mean FROM fitted_points GROUP BY item_id) USING (item_id)
JOIN all_points USING (item_id)
WHERE date_begin >= DATE '2020-01-01' GROUP BY item_id, points, alpha
