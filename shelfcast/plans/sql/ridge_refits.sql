-- Ridge fits of the rows of `fitted_points` for each penalty: once without each point, and once with all of them.
WITH folds AS (
    SELECT *, unnest(range(1, 10))::int AS alpha_tenths
    FROM (SELECT item_id, date_begin AS left_out FROM fitted_points UNION SELECT item_id, NULL FROM fitted_points)
    WHERE item_id IN (SELECT item_id FROM fitted_points GROUP BY item_id HAVING count(*) >= 2)
),
moments AS (
    SELECT item_id, alpha_tenths, left_out, avg(y) AS mean_y, avg(x1) AS mean_x1, avg(x2) AS mean_x2,
           count(*) * var_pop(x1) + alpha_tenths / 10 AS s11, count(*) * var_pop(x2) + alpha_tenths / 10 AS s22,
           count(*) * covar_pop(x1, x2) AS s12, count(*) * covar_pop(x1, y) AS s1y, count(*) * covar_pop(x2, y) AS s2y
    FROM folds JOIN fitted_points USING (item_id) WHERE date_begin IS DISTINCT FROM left_out
    GROUP BY item_id, alpha_tenths, left_out
)
SELECT item_id, alpha_tenths, left_out,
       (s22 * s1y - s12 * s2y) / (s11 * s22 - s12 * s12) AS b,
       (s11 * s2y - s12 * s1y) / (s11 * s22 - s12 * s12) AS c,
       mean_y - b * mean_x1 - c * mean_x2 AS a
FROM moments
