-- Every day of every usable inbox row, as a calendar row.
SELECT seq, batch_no, store_id, item_id, date_begin + step::int AS promo_date, price_before, price_promo,
       {{promo_type}} AS promo_type,
       doc_id, (step + 1)::int AS promo_day
FROM (
    SELECT *, unnest(range(date_end - date_begin + 1)) AS step
    FROM {{lent_inbox}} WHERE item_id != -1 AND date_begin != DATE '1969-12-31'
)
