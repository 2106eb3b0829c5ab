-- Each store and item's latest ordinary promotion of every type.
SELECT * EXCLUDE (seq) FROM {{ordinary_promos}}
QUALIFY row_number() OVER (
    PARTITION BY store_id, item_id, promo_type ORDER BY date_begin DESC, date_end DESC, seq DESC) = 1
