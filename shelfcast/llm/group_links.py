"""Compute exact connected components of related group members without materializing all pairs.

Members are compared in tiles of at most two size-bounded blocks, and each tile emits only a spanning forest of its
matches. The first pass uses one tile per block and connects nearly all members of a duplicate cluster. The second pass
compares members outside a group's largest component (its *core*) with the rest of the group, making the result exact.
This would be quadratic for a *fragmented* group, one with many non-core members, so a callback splits those first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import (
    Materializer,
    connected_components,
    find_local_components,
)
from shelfcast.llm.tasks import map_groups

# Takes a tile and two arrays of row indices, and returns a boolean matrix marking the related pairs.
PairPredicate = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]

# One in this many members of a group's first block is replicated to all its other blocks to connect them.
_VISITING_PART = 8
# A group is fragmented if its non-core members fill more than this many blocks.
_LOOSE_BLOCKS = 2


def connect_within_groups(
    members: DataFrame,
    items: DataFrame,
    is_related: PairPredicate,
    store: Materializer,
    split: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return `node` and `component` assignments that connect every pair of related nodes in the same group.

    `members` must be materialized, with `group`, `leader` (the group's smallest node), `node` and `weight` (its fraction
    of a block). `items` has one row per `node`, with the columns `is_related` reads. Isolated nodes are omitted.

    `split` receives the `group` and `node` of fragmented groups' members. It returns the nodes that may have an edge,
    each with a finer `group` and an `is_passive` flag; no two passive nodes may be related. Without `split`, all members
    of a fragmented group are connected without comparison, which suits callers that only generate candidates.
    """
    # Groups with the same leader mostly overlap, so the first pass merges them.
    leader_members_df = members.select("leader", "node", "weight").distinct()
    large_groups_df = store(
        leader_members_df.groupBy("leader")
        .agg(F.ceil(F.sum("weight")).alias("blocks"))
        .where("blocks > 1")
    )
    edges_df = store(
        _compare(
            _build_initial_tiles(leader_members_df, large_groups_df), items, is_related
        )
    )
    components_df = connected_components(edges_df, store)
    if large_groups_df.isEmpty():
        return components_df

    labeled_df = members.join(large_groups_df, "leader", "left_semi").join(
        components_df, "node", "left"
    )
    labeled_df = store(
        labeled_df.withColumn("component", F.coalesce("component", "node"))
    )
    labeled_df = labeled_df.withColumn("side", F.col("component"))
    fragmented_groups_df = store(
        _find_group_cores(labeled_df)
        .where(F.col("outer_blocks") > _LOOSE_BLOCKS)
        .select("group")
    )
    if not fragmented_groups_df.isEmpty():
        fragmented_members_df = labeled_df.join(fragmented_groups_df, "group")
        labeled_df = labeled_df.join(fragmented_groups_df, "group", "left_anti")
        if split is None:
            edges_df = edges_df.union(
                fragmented_members_df.select("node", "leader").distinct()
            )
        else:
            subgroups_df = fragmented_members_df.drop("group").join(
                split(fragmented_members_df.select("group", "node")), "node"
            )
            subgroups_df = subgroups_df.withColumn(
                "side", F.when(~F.col("is_passive"), F.col("component"))
            )
            labeled_df = store(labeled_df.unionByName(subgroups_df.drop("is_passive")))
    return connected_components(
        edges_df.union(
            store(_compare(_build_remaining_tiles(labeled_df), items, is_related))
        ),
        store,
    )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def _build_initial_tiles(
    leader_members: DataFrame, large_groups: DataFrame
) -> DataFrame:
    num_blocks = F.coalesce("blocks", F.lit(1))
    is_replicated = _assign_block(num_blocks * _VISITING_PART) == 0
    target_blocks = F.when(
        is_replicated, F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array(_assign_block(num_blocks)))
    return (
        leader_members.join(large_groups, "leader", "left")
        .withColumn("block", F.explode(target_blocks))
        .select(
            F.xxhash64("leader", "block").alias("tile"),
            "node",
            F.col("node").alias("component"),
            F.lit(True).alias("is_row"),
            F.lit(True).alias("is_column"),
        )
    )


def _find_group_cores(members: DataFrame) -> DataFrame:
    """Return each group's core (heaviest `side`, needing no internal comparisons) and core/non-core block counts."""
    side_weights_df = members.groupBy("group", "side").agg(
        F.sum("weight").alias("weight")
    )
    return side_weights_df.groupBy("group").agg(
        F.max_by("side", F.struct("weight", "side")).alias("core"),
        F.ceil(F.max("weight")).alias("core_blocks"),
        F.ceil(F.sum("weight") - F.max("weight")).alias("outer_blocks"),
    )


def _build_remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each non-core block with every block in its group."""
    groups_df = _find_group_cores(members).where("outer_blocks > 0")
    in_core = F.col("side").eqNullSafe(F.col("core"))
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    block = F.col("block")
    other_block = F.col("partner")
    return (
        members.join(groups_df, "group")
        .withColumn(
            "block",
            F.when(in_core, outer_blocks + _assign_block(core_blocks)).otherwise(
                _assign_block(outer_blocks)
            ),
        )
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(in_core, outer_blocks).otherwise(outer_blocks + core_blocks)
                    - 1,
                )
            ),
        )
        .select(
            F.xxhash64(
                "group", F.least(block, other_block), F.greatest(block, other_block)
            ).alias("tile"),
            "node",
            "component",
            (block <= other_block).alias("is_row"),
            (block >= other_block).alias("is_column"),
        )
    )


def _compare(
    tile_assignments: DataFrame, items: DataFrame, is_related: PairPredicate
) -> DataFrame:
    def find_spanning_edges(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = (
            np.flatnonzero(tile[flag_col].to_numpy(zero_copy_only=False))
            for flag_col in ("is_row", "is_column")
        )
        # Members are hash-partitioned into blocks, so a small block may be empty.
        row_idx, column_idx = np.nonzero(
            is_related(tile, rows, columns) if len(rows) and len(columns) else [[]]
        )
        component_ids = tile["component"].to_numpy()
        nodes, roots = find_local_components(
            component_ids[rows[row_idx]], component_ids[columns[column_idx]]
        )
        is_non_root = nodes != nodes[roots]
        return nodes[is_non_root], nodes[roots[is_non_root]]

    return map_groups(
        tile_assignments.join(items, "node"),
        "tile",
        find_spanning_edges,
        "node long, other long",
    )
