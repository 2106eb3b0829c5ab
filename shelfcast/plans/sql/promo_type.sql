-- The promotion type of a row's raw code.
CASE WHEN promo_code = 12 THEN 1 WHEN promo_code = 13 THEN 2 WHEN promo_code = 14 THEN 3
     WHEN promo_code = 22 THEN 4 WHEN promo_code IN (2, 8, 9, 20) THEN 5 WHEN promo_code IN (1, 11) THEN 6
     WHEN promo_code = 4 THEN 7 WHEN promo_code IN (16, 17, 18, 19) THEN 8 WHEN promo_code IN (7, 15) THEN 9
     WHEN promo_code = 21 THEN 10 WHEN promo_code IN (23, 27, 28) THEN promo_code
END
