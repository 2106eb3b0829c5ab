-- The calendar that the export files describe, with its codes mapped to types and the inbox files applied.
WITH promo_docs AS MATERIALIZED {{promo_file_documents}},
promo_calendar AS MATERIALIZED (
    SELECT 0 AS seq, store_id, item_id, promo_date, price_before, price_promo, {{promo_type}} AS promo_type, doc_id,
           promo_day
    FROM {{promo_calendar_rebuild}}
)
SELECT * EXCLUDE (seq) FROM {{updated_calendar}}
