-- The calendar after all deliveries in turn. A day belongs to the last delivery that offers it, or else to the
-- stored row that outlived the store's first delivery. It goes if a later delivery to the store names its document.
WITH changes AS (SELECT DISTINCT store_id, batch_no FROM {{lent_inbox}} WHERE batch_no IS NOT NULL),
withdrawals AS (
    SELECT * FROM changes JOIN (SELECT DISTINCT batch_no, doc_id FROM promo_docs WHERE feed = 'inbox') USING (batch_no)
),
candidates AS (
    SELECT *, false AS from_batch
    FROM promo_calendar JOIN (SELECT store_id, min(batch_no) AS batch_no FROM changes GROUP BY ALL) USING (store_id)
    ANTI JOIN withdrawals USING (store_id, batch_no, doc_id)
    UNION ALL BY NAME
    SELECT *, true AS from_batch FROM {{inbox_days}} WHERE batch_no IS NOT NULL
),
winners AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (
        PARTITION BY store_id, item_id, promo_date ORDER BY batch_no DESC, from_batch DESC, seq DESC) = 1
)
SELECT * EXCLUDE (seq) FROM promo_calendar ANTI JOIN changes USING (store_id)
UNION ALL BY NAME
SELECT * EXCLUDE (seq, batch_no, from_batch)
FROM winners d ANTI JOIN withdrawals w ON d.store_id = w.store_id AND d.doc_id = w.doc_id AND d.batch_no < w.batch_no
