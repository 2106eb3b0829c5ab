-- Each two offers of a store and item that share a day.
WITH offers AS (SELECT * FROM {{merged_promo_docs}} WHERE item_id != -1 AND date_begin <= date_end)
SELECT w.seq AS winner_seq, l.seq AS loser_seq, store_id, item_id,
       greatest(w.date_begin, l.date_begin) AS overlap_begin, least(w.date_end, l.date_end) AS overlap_end,
       w.price_promo IS DISTINCT FROM l.price_promo AS price_differs
FROM offers w JOIN offers l USING (store_id, item_id)
WHERE w.date_begin <= l.date_end AND l.date_begin <= w.date_end
  AND (w.date_begin, w.feed = 'legacy', w.seq) > (l.date_begin, l.feed = 'legacy', l.seq)
