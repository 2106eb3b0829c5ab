"""An exact prefix filter for similar sets that mostly fall below the threshold, such as pages sharing a template.

Order a group's shingles by descending frequency. If two sets share k shingles, the rarest of those is at position k or
later in both. For a Jaccard similarity of t, k is at least t times the size of the larger set, and 2t / (1 + t) times
the size of the smaller. A matching pair therefore needs a shared shingle whose position meets the first bound in one
set, and the second, stricter bound in the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import to_list_array, unpack_binary
from shelfcast.llm.components import Materializer, connected_components
from shelfcast.operators.joins import join_lookup

_SHINGLE_KEY_COLUMNS = ["group", "shingle"]


def split_by_rarest_shingles(
    members: DataFrame, sets: DataFrame, least: Fraction, store: Materializer
) -> DataFrame:
    """Return the members that pass the filter at Jaccard threshold `least`, with their connected component as `group`.

    A node `is_passive` if none of its shared shingles meets the stricter bound. It cannot be the smaller set of a match.
    """

    def unpack_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("shingles").append_column(
                "shingles", to_list_array(*unpack_binary(batch["shingles"], np.int64))
            )

    def meets_position_bound(ratio: Fraction) -> Column:
        return (
            F.col("place").cast("long") * ratio.denominator
            >= F.col("size") * ratio.numerator
        )

    shingles = members.join(sets, "node").mapInArrow(
        unpack_shingles, "node long, group long, shingles array<long>"
    )
    shingles = shingles.selectExpr(
        "group",
        "node",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    position = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "shingle")
    )
    rare_shingles = store(
        join_lookup(
            shingles,
            shingles.groupBy(*_SHINGLE_KEY_COLUMNS).count().where("count > 1"),
            _SHINGLE_KEY_COLUMNS,
        )
        .withColumn("place", position)
        .where(meets_position_bound(least))
        .select(
            *_SHINGLE_KEY_COLUMNS,
            "node",
            meets_position_bound(2 * least / (1 + least)).alias("very_late"),
        )
    )
    min_nodes = (
        rare_shingles.where("very_late")
        .groupBy(*_SHINGLE_KEY_COLUMNS)
        .agg(F.min("node").alias("other"))
    )
    edges = store(
        join_lookup(rare_shingles, min_nodes, _SHINGLE_KEY_COLUMNS)
        .where("node != other")
        .select("node", "other")
        .distinct()
    )
    nodes = rare_shingles.groupBy("node").agg(
        (~F.bool_or("very_late")).alias("is_passive")
    )
    return nodes.join(
        connected_components(edges, store).withColumnRenamed("component", "group"),
        "node",
    )
