-- One run over the files from before August 2022, then one over the rest together with what the first one saved.
WITH arrivals AS (
    SELECT a.*, modified_at < TIMESTAMP '2022-08-01' AS is_early
    FROM {{supplier_change_archive}} a JOIN landing_files USING (file_path)
),
saved AS (WITH changes AS (SELECT * FROM arrivals WHERE is_early) SELECT * FROM {{supplier_terms}})
SELECT * FROM (
    WITH changes AS (
        SELECT * FROM arrivals WHERE NOT is_early UNION ALL BY NAME SELECT *, 'insert' AS operation FROM saved
    )
    SELECT * FROM {{supplier_terms}}
)
