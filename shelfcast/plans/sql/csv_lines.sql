-- Every data line of the CSV feeds, with its fields by name as text and the reason for refusing it, if any.
WITH lines AS (
    SELECT * EXCLUDE (body, pieces), unnest(pieces) AS line, generate_subscripts(pieces, 1)::int AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS pieces FROM {{csv_files}} WHERE path_fits)
),
split AS (
    SELECT *, [
        nullif(trim(CASE WHEN trim(field) LIKE '"%"' THEN replace(trim(field)[2:-2], '""', '"') ELSE field END), '')
        FOR field IN regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1)
    ] AS fields
    FROM lines
),
headed AS (
    SELECT *, CASE WHEN feed = 'markdown' THEN ['date', 'Item', 'normal', 'price', 'quantity']
                   WHEN feed = 'price_history' THEN ['date', 'Item', 'price', 'code']
                   ELSE first_value(fields) OVER (PARTITION BY file_path ORDER BY line_no) END AS header,
           CASE WHEN feed IN ('check', 'online', 'consumption') THEN 'DateFact' WHEN feed = 'stock' THEN 'DateEnd'
                ELSE 'date' END AS date_name,
           CASE feed WHEN 'check' THEN ['Qnty', 'PriceBase', 'SumTotal']
                     WHEN 'markdown' THEN ['normal', 'price', 'quantity']
                     WHEN 'online' THEN ['Qnty'] WHEN 'stock' THEN ['StockQuantity']
                     WHEN 'consumption' THEN ['Qnty'] WHEN 'price_history' THEN ['price']
                     WHEN 'write_off_history' THEN ['coef']
                     WHEN 'predictions' THEN ['prediction'] ELSE ['Cost'] END AS number_names,
           CASE feed WHEN 'consumption' THEN ['Type', 'CodeOperation'] WHEN 'price_history' THEN ['code']
                     ELSE [] END AS code_names
    FROM split
),
named AS (
    SELECT *, fields[list_position(header, IF(feed = 'write_off_history', 'item_id', 'Item'))] AS item_text,
           fields[list_position(header, date_name)] AS date_text,
           fields[list_position(header, 'Supplier')] AS supplier,
           CASE WHEN feed = 'provider' THEN fields[list_position(header, 'LeadDays')] END AS lead_text,
           [fields[list_position(header, name)] FOR name IN number_names] AS number_texts,
           [fields[list_position(header, name)] FOR name IN code_names] AS code_texts
    FROM headed WHERE line != '' AND (line_no > 1 OR feed IN ('markdown', 'price_history'))
)
SELECT seq, feed, file_path, modified_at, line_no, line, store_id, operation, change_time, supplier,
       CASE WHEN regexp_full_match(item_text, '\d+(\.0)?')
            THEN try_cast(split_part(item_text, '.', 1) AS bigint) END AS item_id,
       CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') THEN try_cast(date_text AS date) END AS line_date,
       try_cast(lead_text AS int) AS lead_days,
       [try_cast(number AS double) FOR number IN number_texts] AS numbers,
       [try_cast(code AS int) FOR code IN code_texts] AS codes,
       CASE WHEN len(fields) != len(header) THEN 'field_count'
            WHEN coalesce(item_id, 0) = 0 THEN 'bad_item'
            WHEN line_date IS NULL AND feed != 'provider' THEN 'bad_date'
            WHEN NOT regexp_full_match(lead_text, '\d{1,9}')
              OR len([number FOR number IN number_texts IF NOT regexp_full_match(number, '-?\d+(\.\d+)?')]) > 0
              OR len([code FOR code IN code_texts IF NOT regexp_full_match(code, '\d{1,9}(\.0)?')]) > 0
            THEN 'bad_number'
       END AS reason
FROM named
