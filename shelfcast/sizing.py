"""Task count estimation and skew detection.

Spark sizes shuffle partitions by compressed bytes. That ignores the rows a task generates after the shuffle, and
how much larger rows are in a sort or a hash table. Stages where this matters are sized by row count instead.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS = 1_000_000
# Approximate number of rows sampled per `TASK_ROWS` to estimate group sizes. Does not affect results.
_PROBES_PER_TASK = 10_000


def estimate_num_tasks(spark: SparkSession, rows: int | None) -> int:
    """Return a task count that uses all cores and gives each task at most about `TASK_ROWS` rows."""
    return max(
        math.ceil((rows or 0) / TASK_ROWS), spark.sparkContext.defaultParallelism
    )


@dataclass(frozen=True)
class GroupSizes:
    """The number of `tasks` needed to shuffle by `keys`, and the key hashes of the skewed groups (`crowded`).

    A group is skewed if it exceeds half of `TASK_ROWS`, so there are at most two per task.
    """

    keys: Sequence[str]
    tasks: int
    crowded: list[int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], weight: str = "1") -> GroupSizes:
        """Estimate the row count per key from a sample, weighting each row by the SQL expression `weight`."""
        sample_interval = max(TASK_ROWS // _PROBES_PER_TASK, 1)
        sample_df = rows.select(*keys, F.expr(weight).alias("weight")).where(
            F.rand(0) * sample_interval < F.col("weight")
        )
        sizes_df = sample_df.groupBy(F.xxhash64(*keys).alias("key")).agg(
            F.expr(f"sum(greatest(weight, {sample_interval})) AS size")
        )
        is_skewed = F.col("size") > TASK_ROWS // 2
        total_rows, skewed_hashes = sizes_df.agg(
            F.sum("size"), F.collect_list(F.when(is_skewed, F.col("key")))
        ).first()
        return cls(
            keys, estimate_num_tasks(rows.sparkSession, total_rows), skewed_hashes
        )

    def thin(
        self, rows: DataFrame, reduce_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `reduce_fn` to skewed groups before the shuffle. Scans the input twice only if there are any."""
        if not self.crowded:
            return rows
        is_skewed = F.xxhash64(*self.keys).isin(self.crowded)
        return rows.where(~is_skewed).unionByName(
            reduce_fn(rows.where(is_skewed)), allowMissingColumns=True
        )
