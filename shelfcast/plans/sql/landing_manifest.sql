-- Feed, store and size of every landing file.
SELECT file_path, CASE WHEN file_path LIKE '%/%' THEN split_part(file_path, '/', 1) END AS feed,
       CASE WHEN regexp_matches(file_path, '^[^/]*/\d{1,18}/')
            THEN split_part(file_path, '/', 2)::bigint END AS store_id,
       coalesce(strlen(body), octet_length(workbook), 0) AS size_bytes, modified_at
FROM landing_files
