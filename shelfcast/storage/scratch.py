"""Intermediate results that outlive any executor, kept in the folder named by `spark.checkpoint.dir`."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shelfcast.storage.folder import HadoopFolder


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shelfcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty scratch directory under the shared directory. It is deleted when the application exits."""
    return HadoopFolder(spark, get_shared_dir(spark)).new_temporary_child("shelfcast")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` and return the checkpointed DataFrame."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a lookup table as Parquet, so that joins are planned on its actual size rather than its source's.

    Below the session's broadcast threshold, Spark broadcasts it and avoids shuffling the large side.
    Above the threshold, Spark uses a shuffle join and adaptive query execution splits skewed partitions.
    """
    return _stored(lookup_df, f"{create_scratch_dir(lookup_df.sparkSession)}/lookup")


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame as Parquet. The files are deleted when the context exits."""
    with HadoopFolder(spark, get_shared_dir(spark)).passing_child(
        "shelfcast"
    ) as temp_dir:
        yield lambda rows: _stored(rows, f"{temp_dir}/{uuid4().hex}")


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
