"""Driver-side helpers for collecting small results and running Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

# Jobs only ever collect stores, deliveries and months to the driver.
MAX_LISTED = 100_000


def collect_with_limit(rows: DataFrame) -> list:
    """Collect a DataFrame that is expected to be small, raising ValueError if it exceeds `MAX_LISTED` rows."""
    collected = rows.limit(MAX_LISTED + 1).collect()
    if len(collected) > MAX_LISTED:
        raise ValueError(f"more than {MAX_LISTED} different values of {rows.columns}")
    return collected


def distinct_values(rows: DataFrame, column: str) -> list:
    """Return the sorted distinct values of a low-cardinality, non-null column."""
    return sorted(
        value for (value,) in collect_with_limit(rows.select(column).distinct())
    )


def get_max_seq(rows: DataFrame) -> int | None:
    """Return the highest `seq` (arrival order), or None if there are no rows."""
    return rows.agg(F.max("seq")).first()[0]


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave cores idle.

    Waits for all of them, then returns their results in order or raises the first failure.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
