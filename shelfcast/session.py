"""Spark session setup."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Performance tuning only: job results do not depend on the session configuration.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if that introduces an extra shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tables are partitioned by store, so file count matters as much as data size: keep small writes parallel
    # across cores, split large stores early, and list a few hundred partitions without launching a job.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # With a large heap, Spark would allocate 64 MB pages for every sort and aggregate. Use 4 MiB minus the array
    # header, since exactly 4 MiB would occupy two G1 GC regions.
    "spark.buffer.pageSize": "4194288b",
    # Jobs in a run share most of their generated code, which does not fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Clean up unreferenced checkpoints so that a long-running stream does not fill the shared directory.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site for every column costs more than query planning itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `settings` override the defaults above; `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so it can prune the joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)
