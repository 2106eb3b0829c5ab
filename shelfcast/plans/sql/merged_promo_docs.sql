-- One row per store, item and interval of the two exports: legacy beats current, then the later row.
WITH labels(promo_label, label_code) AS (
    VALUES ('1+1', 12), ('2+1', 13), ('3+1', 14), ('4+1', 22), ('лучшая цена', 20), ('по карте', 1),
           ('при покупке 2', 4), ('при покупке 3', 17), ('при покупке n шт', 16), ('при покупке от 2-х шт', 18),
           ('при покупке от n штук', 19), ('скидка % на 2-ю шт', 15), ('скидка 50% на 2-ую бутылк', 7),
           ('удар', 2), ('Хаммер', 5)
)
SELECT store_id, item_id, date_begin, date_end,
       CASE WHEN feed = 'legacy' THEN label_code ELSE promo_code END AS promo_code,
       price_before, price_promo,
       CASE WHEN feed = 'legacy' THEN '0' ELSE doc_id END AS doc_id,
       feed, seq
FROM {{dated_promo_docs}} LEFT JOIN labels USING (promo_label)
WHERE feed IN ('legacy', 'current') AND begin_text != '1969-12-31 23:59:59.999999999'
  AND date_begin IS NOT NULL AND date_end IS NOT NULL AND item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id, item_id, date_begin, date_end ORDER BY feed = 'legacy' DESC, seq DESC) = 1
