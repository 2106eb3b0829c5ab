-- Each currently listed pair keeps its first known row, or else takes its first current one, dated yesterday.
SELECT store_id, item_id, item_class, item_name,
       CASE WHEN edition = 'known' THEN first_seen ELSE DATE '2022-09-04' END AS first_seen
FROM assortment SEMI JOIN (SELECT store_id, item_id FROM assortment WHERE edition = 'current') USING (store_id, item_id)
WHERE edition IN ('known', 'current')
QUALIFY row_number() OVER (PARTITION BY store_id, item_id ORDER BY edition = 'known' DESC, seq) = 1
