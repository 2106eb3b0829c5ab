-- The mean squared error of predicting each row of `fitted_points` from the fit without it.
SELECT f.item_id, alpha_tenths, count(*) AS points, avg(pow(y - a - b * x1 - c * x2, 2)) AS loo_mse
FROM {{ridge_refits}} f JOIN fitted_points p ON f.item_id = p.item_id AND left_out = date_begin
GROUP BY f.item_id, alpha_tenths
