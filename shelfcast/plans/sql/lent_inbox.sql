-- The inbox rows, where stores 956 and 1521 have copies of store 1463's in place of their own.
WITH inbox AS (SELECT * FROM {{dated_promo_docs}} WHERE feed = 'inbox')
SELECT * FROM inbox WHERE store_id NOT IN (956, 1521)
UNION ALL SELECT * REPLACE (956 AS store_id) FROM inbox WHERE inbox.store_id = 1463
UNION ALL SELECT * REPLACE (1521 AS store_id) FROM inbox WHERE inbox.store_id = 1463
