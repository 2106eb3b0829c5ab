-- Promotions outside the holiday seasons whose discount lies between 5% and 60%.
SELECT seq, store_id, item_id, promo_type, date_begin, date_end, qty_mean,
       (price_before - price_promo) / nullif(price_before + 0.00001, 0) AS discount, price_before, price_promo
FROM {{planning_promos}} WHERE season NOT IN (8, 9, 24) AND discount BETWEEN 0.05 AND 0.6
