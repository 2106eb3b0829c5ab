"""Structured Streaming jobs that incrementally update versioned tables.

Each call processes the files that have arrived since the last call with the same `out_dir`, then stops and
returns the table. Late data is always accepted, so none of the streams uses a watermark.
"""
