-- The first fault of each promotion document row.
SELECT * FROM (
    SELECT seq, feed, store_id, doc_id,
           CASE WHEN doc_id IS NULL AND feed != 'legacy' THEN 'no_doc_id'
                WHEN item_id = -1 THEN NULL
                WHEN item_id IS NULL THEN 'no_item'
                WHEN begin_text = '1969-12-31 23:59:59.999999999' THEN 'sentinel_begin'
                WHEN date_end IS NULL OR date_begin IS NULL THEN 'bad_date'
                WHEN date_begin > date_end THEN 'reversed'
                WHEN price_promo IS NULL THEN 'no_promo_price'
                WHEN price_before IS NULL OR price_before = 0 OR price_before < price_promo THEN 'bad_regular_price'
           END AS reason
    FROM {{dated_promo_docs}}
) WHERE reason IS NOT NULL
