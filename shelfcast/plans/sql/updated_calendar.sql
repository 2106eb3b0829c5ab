-- The calendar after the whole inbox has been applied, with each row's seq.
WITH changed AS (SELECT DISTINCT store_id FROM {{lent_inbox}}),
candidates AS (
    SELECT *, false AS from_batch
    FROM promo_calendar SEMI JOIN changed USING (store_id)
    ANTI JOIN (SELECT doc_id FROM promo_docs WHERE feed = 'inbox') USING (doc_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (batch_no), true AS from_batch FROM {{inbox_days}}
)
SELECT * FROM promo_calendar ANTI JOIN changed USING (store_id)
UNION ALL BY NAME
SELECT * EXCLUDE (from_batch) FROM candidates
QUALIFY row_number() OVER (PARTITION BY store_id, item_id, promo_date ORDER BY from_batch DESC, seq DESC) = 1
