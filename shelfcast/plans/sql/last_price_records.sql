-- The last price record of each store, item and day.
SELECT store_id, item_id, price_date, price, price_code FROM price_history
QUALIFY row_number() OVER (PARTITION BY store_id, item_id, price_date ORDER BY seq DESC) = 1
