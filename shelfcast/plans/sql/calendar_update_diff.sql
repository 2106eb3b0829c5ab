-- The days on which the updated calendar differs from the stored one. An untouched store has none.
WITH earlier AS (
    SELECT * FROM promo_calendar WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id, promo_date ORDER BY seq DESC) = 1
),
later AS (
    SELECT * FROM {{updated_calendar}} WHERE item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, item_id, promo_date ORDER BY seq DESC) = 1
)
SELECT store_id, item_id, promo_date,
       CASE WHEN o.seq IS NULL THEN 'added' WHEN n.seq IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
       o.doc_id AS old_doc_id, n.doc_id AS new_doc_id,
       o.price_promo AS old_price_promo, n.price_promo AS new_price_promo
FROM earlier o FULL JOIN later n USING (store_id, item_id, promo_date)
WHERE o.price_before IS DISTINCT FROM n.price_before OR o.price_promo IS DISTINCT FROM n.price_promo
   OR o.promo_type IS DISTINCT FROM n.promo_type OR o.doc_id IS DISTINCT FROM n.doc_id
   OR o.promo_day IS DISTINCT FROM n.promo_day
