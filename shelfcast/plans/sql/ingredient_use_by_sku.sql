-- Delivered items as they are, and delivered ingredients once per link of the store's catalog.
WITH deliveries AS (SELECT * FROM consumption WHERE operation_code = 1 AND (qty IS NULL OR qty <= 50000))
SELECT store_id, item_id, use_date, coalesce(sum(amount), 0) AS qty
FROM (
    SELECT store_id, item_id, use_date, qty AS amount FROM deliveries WHERE entity_type = 1
    UNION ALL
    SELECT d.store_id, l.item_id, use_date, qty * replacement_coeff
    FROM deliveries d JOIN item_links l ON d.store_id = l.store_id AND d.item_id = l.entity_id
    WHERE entity_type = 2 AND link_kind = 'catalog' AND catalog_type = 1
) GROUP BY ALL
