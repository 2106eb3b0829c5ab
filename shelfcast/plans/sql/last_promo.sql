-- Each store and item's latest ordinary promotion.
SELECT * EXCLUDE (seq) FROM {{ordinary_promos}}
QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY date_begin DESC, date_end DESC, seq DESC) = 1
