"""File layout and format options for output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

# CSV options that round-trip any string, except that empty strings are read back as null.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Use more shuffle partitions than a chain has stores, so that each store is sized and split independently.
_SALT_BUCKETS = 1024


def repartition_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Rebalance rows so that large partitions are written by many tasks and small ones produce a single file."""
    return df.hint("rebalance", _SALT_BUCKETS, partition_col)
