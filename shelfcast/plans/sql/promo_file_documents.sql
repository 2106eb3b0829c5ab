-- The lines of the promotion files as promotion documents, numbered in their order of arrival.
WITH lines AS (
    SELECT seq, feed, IF(feed = 'legacy', ';', ',') AS mark, unnest(pieces) AS line,
           generate_subscripts(pieces, 1) AS line_no
    FROM (
        SELECT seq, regexp_split_to_array(body, '\r?\n') AS pieces,
               regexp_extract(file_path, '^promo_(legacy|current|inbox)/[^/]+\.csv$', 1) AS feed
        FROM feed_files
    ) WHERE feed != ''
),
split AS (
    SELECT *, [
        CASE WHEN trim(field) LIKE '"%"' THEN replace(trim(field)[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || mark, '( *"(?:[^"]|"")*" *|[^' || mark || ']*)' || mark, 1)
    ] AS fields
    FROM lines
),
headed AS (
    SELECT *, ['store_id', 'Item', 'PromoTypeCode', 'DateBegin', 'DateEnd', 'SalePriceBeforePromo',
               'SalePriceTimePromo', 'doc_id'] AS wanted,
           CASE feed WHEN 'current' THEN list_append(wanted, 'uploaded')
                     WHEN 'legacy' THEN list_prepend('label', list_select(wanted, [4, 5, 2, 1, 6, 7]))
                     ELSE first_value([trim(name) FOR name IN fields]) OVER (PARTITION BY seq ORDER BY line_no)
           END AS header
    FROM split
),
named AS (
    SELECT *, [nullif(trim(fields[list_position(header, name)]), '') FOR name IN wanted] AS texts
    FROM headed WHERE line != '' AND len(fields) = len(header) AND (line_no > 1 OR feed != 'inbox')
),
typed AS (
    SELECT *, [try_cast(regexp_extract(value, '^(-?\d+)(\.0)?$', 1) AS bigint) FOR value IN texts] AS integers,
           [try_cast(regexp_extract(value, '^-?\d+(\.\d+)?$') AS double) FOR value IN texts] AS decimals
    FROM named
)
SELECT row_number() OVER (ORDER BY typed.seq, line_no) AS seq, feed, 1 AS batch_no, integers[1] AS store_id,
       integers[2] AS item_id, IF(feed = 'legacy', fields[1], NULL) AS promo_label,
       try_cast(integers[3] AS int) AS promo_code, texts[4] AS begin_text,
       try_cast(regexp_extract(texts[5], '^\d{4}-\d\d-\d\d$') AS date) AS date_end,
       decimals[6] AS price_before, decimals[7] AS price_promo, texts[8] AS doc_id
FROM typed WHERE integers[1] IS NOT NULL
