-- A period starts on a store and item's first record and wherever the price or the code changes.
SELECT store_id, item_id, price_date AS valid_from,
       lead(price_date) OVER (PARTITION BY store_id, item_id ORDER BY price_date) - 1 AS valid_to, price, price_code
FROM (
    SELECT * FROM {{last_price_records}}
    WINDOW series AS (PARTITION BY store_id, item_id ORDER BY price_date)
    QUALIFY row_number() OVER series = 1 OR price IS DISTINCT FROM lag(price) OVER series
         OR price_code IS DISTINCT FROM lag(price_code) OVER series
)
