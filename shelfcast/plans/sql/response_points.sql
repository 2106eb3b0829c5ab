-- Demand per store and discount of every ordinary campaign with more than ten rows that sold.
SELECT item_id, date_begin, store_count, qty_sum / store_count AS y, round_even(d * 100, 0) / 100 AS x1, d * d AS x2
FROM (
    SELECT item_id, date_begin, count(*) AS store_count, sum(qty_mean) AS qty_sum,
           (avg(price_before) - avg(price_promo)) / nullif(avg(price_before) + 0.00001, 0) AS d
    FROM {{planning_promos}} WHERE season NOT IN (8, 9, 24) GROUP BY item_id, date_begin
)
WHERE store_count > 10 AND qty_sum > 0 AND d BETWEEN 0.05 AND 0.6
