"""Batch jobs. Each reads the retail chain's tables, applies operators and returns a DataFrame.

Every job takes `(spark, data_dir)`. Jobs that save their result also take `out_dir` and return the saved rows.
`run_date` is used as the current date, and `stores` limits which stores a run processes and overwrites.
"""
