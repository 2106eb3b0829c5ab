-- Promotion documents with the date at the start of their begin text.
SELECT *, CASE WHEN regexp_matches(begin_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_cast(left(begin_text, 10) AS date) END AS date_begin
FROM promo_docs
