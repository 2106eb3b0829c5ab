-- The refused lines, and the files whose path does not fit.
SELECT * EXCLUDE (feed) FROM (
    SELECT feed, file_path, line_no, reason, line FROM {{csv_lines}} WHERE reason IS NOT NULL
    UNION ALL SELECT feed, file_path, 0, 'bad_path', NULL FROM {{csv_files}} WHERE NOT path_fits
) WHERE feed IN ('check', 'markdown', 'stock', 'provider', 'predictions')
