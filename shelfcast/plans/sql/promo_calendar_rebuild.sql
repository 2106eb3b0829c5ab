-- The winning exported offer of every store, item and day.
SELECT store_id, item_id, date_begin + step::int AS promo_date, price_before, price_promo, promo_code, doc_id,
       (step + 1)::int AS promo_day
FROM (
    SELECT *, unnest(range(date_end - date_begin + 1)) AS step
    FROM {{merged_promo_docs}}
    WHERE item_id != -1 AND store_id IN (SELECT store_id FROM stores)
)
QUALIFY row_number() OVER (
    PARTITION BY store_id, item_id, promo_date ORDER BY date_begin DESC, feed = 'legacy' DESC, seq DESC) = 1
