-- The first calendar row of each store, item and day.
SELECT * FROM promo_calendar
QUALIFY row_number() OVER (PARTITION BY store_id, item_id, promo_date ORDER BY seq) = 1
