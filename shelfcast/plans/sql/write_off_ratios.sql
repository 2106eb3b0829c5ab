-- Each item's value on each of its store's recent snapshots, over its value on the one before.
WITH chosen AS (
    SELECT * FROM write_off_coefs
    WINDOW store AS (PARTITION BY store_id)
    QUALIFY max(coef_date) OVER store > DATE '2022-08-15' AND (
        coef_date > DATE '2022-08-15' OR coef_date = max(coef_date) FILTER (coef_date <= DATE '2022-08-15') OVER store)
),
means AS (SELECT store_id, item_id, coef_date, avg(coef) AS mean FROM chosen WHERE coef IS NOT NULL GROUP BY ALL)
SELECT store_id, item_id, coef_date AS change_date, coalesce(mean / nullif(lag(mean) OVER series, 0), 1) AS ratio
FROM (SELECT DISTINCT store_id, item_id FROM means)
JOIN (SELECT DISTINCT store_id, coef_date FROM means) USING (store_id)
LEFT JOIN means USING (store_id, item_id, coef_date)
WINDOW series AS (PARTITION BY store_id, item_id ORDER BY coef_date)
QUALIFY row_number() OVER series > 1
