-- The files below the CSV folders, with the values in their path and whether the path fits.
SELECT seq, file_path, modified_at, body, split_part(file_path, '/', 1) AS feed,
       try_cast(split_part(file_path, '/', 2) AS bigint) AS store_id,
       split_part(file_path, '/', 3) AS operation,
       try_strptime(split_part(file_path, '/', 4), '%Y-%m-%d %H:%M:%S.%f.csv') AS change_time,
       store_id IS NOT NULL AND CASE
           WHEN feed = 'provider' THEN change_time IS NOT NULL
               AND regexp_full_match(file_path, 'provider/\d+/[^/]+/\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{6}\.csv')
           ELSE regexp_full_match(file_path, '[a-z_]+/\d+/[^/]+\.csv')
       END AS path_fits
FROM (SELECT * FROM landing_files UNION ALL BY NAME SELECT * FROM feed_files)
WHERE regexp_matches(
    file_path, '^(check|markdown|online|stock|provider|predictions|price_history|consumption|write_off_history)/')
