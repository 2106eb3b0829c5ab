-- Each item's fit to all rows of `fitted_points` at its best penalty, with negative slopes clipped.
WITH best AS (
    SELECT item_id, min(alpha_tenths) AS alpha_tenths
    FROM (
        SELECT * FROM {{left_out_errors}}
        QUALIFY loo_mse <= min(loo_mse) OVER (PARTITION BY item_id) * (1 + 1e-9) + 1e-12
    ) GROUP BY item_id
)
SELECT item_id, count(*) AS points, alpha_tenths / 10 AS alpha, a, greatest(f.b, 0) AS b, greatest(f.c, 0) AS c,
       CASE WHEN min(y) = max(y) THEN 1 ELSE 1 - avg(pow(y - a - f.b * x1 - f.c * x2, 2)) / var_pop(y) END AS score
FROM best JOIN {{ridge_refits}} f USING (item_id, alpha_tenths) JOIN fitted_points USING (item_id)
WHERE left_out IS NULL GROUP BY item_id, alpha_tenths, a, f.b, f.c
