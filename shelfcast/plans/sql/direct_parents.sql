-- Each child item's smallest parent.
SELECT entity_id AS item_id, min(item_links.item_id) AS parent_id
FROM item_links WHERE link_kind = 'parent' GROUP BY entity_id
