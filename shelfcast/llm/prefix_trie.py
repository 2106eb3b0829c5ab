"""Build a prefix trie over conversations to find shared prefixes and measure the text saved by deduplicating them.

A node is a distinct sequence of leading turns, keyed by a chained 128-bit digest, so no text is ever shuffled. Most
conversations soon diverge from all others into a unique *tail*. A count-min sketch proves nearly all tails unique, and
their nodes are emitted directly from the scan. Only potentially shared prefixes are aggregated, and the result is exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.count_min import MAX_WIDTH, build_count_min_sketch
from shelfcast.llm.tasks import stream_groups
from shelfcast.operators.rows import union_by_name
from shelfcast.storage.scratch import materialize_lookup

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "n_ends",
)

_ROOT_DIGEST = bytes(16)
_PREFIXES_SCHEMA = "conv_id long, depth long, digest binary, parent binary, child binary, tokens long, is_end boolean"
# Salting spreads the children of one node over up to this many join keys.
_NUM_SALT_BUCKETS = 1024
# The ids of conversations ending at one node are concatenated in id ranges of this size.
_IDS_PER_GROUP = 1 << 16


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose nodes are identified by their smallest `conv_id` and their `depth`; the root has depth 0.

    `n_convs` conversations start with a node's prefix and `n_ends` of them end there. `n_leaves` and `saved_tokens`
    cover the node and its whole subtree. Each node saves the tokens of its last turn `n_convs - 1` times.
    """

    grouped: DataFrame
    tails: DataFrame
    grouped_ends: DataFrame

    @property
    def nodes(self) -> DataFrame:
        return self.grouped.select(*NODE_COLUMNS).unionByName(self.tails)

    def copies(self) -> DataFrame:
        """Return the conversations that duplicate one with a smaller id, with the smallest such id as `copy_of`."""
        originals = self.grouped.where("n_ends > 1").selectExpr(
            "digest", "first_end AS copy_of", "explode(salts) AS salt"
        )
        matches = self.grouped_ends.withColumn("salt", _salt()).join(
            originals, ["digest", "salt"]
        )
        return matches.where("conv_id > copy_of").select("conv_id", "copy_of")

    def nodes_with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a hash of the ids ending there (decimal, ascending, comma-separated)."""

        def hash_ids(id_ranges: Iterator[dict]) -> Iterator[dict]:
            first = next(id_ranges)
            hasher = hashlib.sha256(first["ids"].encode())
            for id_range in id_ranges:
                hasher.update(f",{id_range['ids']}".encode())
            yield {"digest": first["digest"], "ends_sha256": hasher.hexdigest()}

        ids = F.expr(
            "array_join(CAST(sort_array(collect_list(conv_id)) AS array<string>), ',') AS ids"
        )
        id_ranges = self.grouped_ends.groupBy(
            "digest", F.expr(f"conv_id DIV {_IDS_PER_GROUP} AS id_range")
        ).agg(ids)
        digests = stream_groups(
            id_ranges,
            ["digest"],
            ["id_range"],
            hash_ids,
            "digest binary, ends_sha256 string",
        )
        grouped = self.grouped.join(digests, "digest", "left").select(
            *NODE_COLUMNS, "ends_sha256"
        )
        fallback_sql = "sha2(IF(n_ends = 1, string(conv_id), ''), 256)"
        return union_by_name(grouped, self.tails).withColumn(
            "ends_sha256", F.expr(f"coalesce(ends_sha256, {fallback_sql})")
        )


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    tokens: Column | None = None,
    max_sketch_width: int = MAX_WIDTH,
) -> PrefixTrie:
    """Build the trie from rows of `conv_id`, `turn`, `role` and `text`. `conversations` may add ids that have no turns.

    `tokens` is the size of a turn, by default its text length in code points. A null role or text is treated as empty.
    Null turn numbers sort first. Rows sharing a turn number, including duplicates, are separate turns ordered by digest.
    Rows with a null id are dropped and other columns are ignored. Empty input produces no nodes, not even a root.

    A conversation of any length streams through one task at 50 bytes per turn. Any number of them may share a prefix.
    """
    n_tokens = F.coalesce(
        F.length("text") if tokens is None else tokens, F.lit(0)
    ).cast("long")
    df = turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        _turn_digest().alias("content"),
        n_tokens.alias("tokens"),
    )
    if conversations is not None:
        df = union_by_name(df, conversations.select(F.col("conv_id").cast("long")))
    hash_chains = stream_groups(
        df.where("conv_id IS NOT NULL"),
        ["conv_id"],
        ["turn", "content"],
        _generate_prefixes,
        _PREFIXES_SCHEMA,
    )
    prefixes = materialize_lookup(hash_chains)

    may_repeat = build_count_min_sketch(prefixes, "digest", max_sketch_width).may_repeat
    flagged = prefixes.withColumn("may_be_shared", may_repeat("digest"))
    shared = flagged.withColumn("goes_on_shared", may_repeat("child")).where(
        "may_be_shared"
    )
    unique = flagged.withColumn("follows_shared", may_repeat("parent")).where(
        "NOT may_be_shared"
    )
    grouped = materialize_lookup(_group_prefixes(shared))
    parents = grouped.selectExpr(
        "digest AS parent", "conv_id AS parent_conv_id", "explode(salts) AS salt"
    )

    def with_grouped_parents(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("salt", _salt()).join(
            parents, ["parent", "salt"], "left"
        )

    tails = union_by_name(
        with_grouped_parents(unique.where("follows_shared")),
        unique.where("NOT follows_shared"),
    )
    tail_stats = {
        "n_convs": "1",
        "n_children": "NOT is_end",
        "n_leaves": "1",
        "saved_tokens": "0",
        "n_ends": "is_end",
    }
    tails = tails.withColumns(
        {name: F.expr(value).cast("long") for name, value in tail_stats.items()}
    )
    # A parent that was not grouped is unique, and so belongs to the same conversation.
    parent_cols = {
        "parent_conv_id": F.expr(
            "IF(depth > 0, coalesce(parent_conv_id, conv_id), NULL)"
        )
    }
    return PrefixTrie(
        with_grouped_parents(grouped).withColumns(parent_cols),
        tails.withColumns(parent_cols).select(*NODE_COLUMNS),
        prefixes.where("is_end")
        .where(may_repeat("digest"))
        .select("conv_id", "digest"),
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn (null for the root), enough to rebuild every conversation."""
    depth = F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", _turn_digest())
    )
    content_cols = (
        F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")
    )
    return nodes.join(
        turns.select("conv_id", depth.alias("depth"), *content_cols),
        ["conv_id", "depth"],
        "left",
    )


def _turn_digest() -> Column:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    return F.unhex(F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256))


def _salt() -> Column:
    return F.pmod(F.xxhash64("conv_id"), F.lit(_NUM_SALT_BUCKETS))


def _generate_prefixes(turns: Iterator[dict]) -> Iterator[dict]:
    """Yield a conversation's prefixes in order. The empty root is its own parent, and the last prefix its own child."""
    first = next(turns)
    prefix = {
        "conv_id": first["conv_id"],
        "depth": 0,
        "digest": _ROOT_DIGEST,
        "parent": _ROOT_DIGEST,
        "tokens": 0,
    }
    for turn in chain([first], turns):
        if turn["content"] is not None:
            child = hashlib.sha256(prefix["digest"] + turn["content"]).digest()[
                : len(_ROOT_DIGEST)
            ]
            yield prefix | {"child": child, "is_end": False}
            updates = {
                "depth": prefix["depth"] + 1,
                "digest": child,
                "parent": prefix["digest"],
                "tokens": turn["tokens"],
            }
            prefix = prefix | updates
    yield prefix | {"child": prefix["digest"], "is_end": True}


def _group_prefixes(shared: DataFrame) -> DataFrame:
    """Aggregate potentially shared prefixes into nodes, in a fixed number of steps regardless of trie depth.

    Each node is attributed to its smallest `conv_id`. A subtree's total is then the sum, over its root's conversations,
    of their contributions at that depth or deeper. A conversation that continues as a tail contributes one child where
    it diverges, and one leaf.
    """
    node_stats = shared.groupBy("digest", "depth").agg(
        F.min("conv_id").alias("conv_id"),
        F.expr("(count(*) - 1) * max(tokens) AS saving"),
        F.bool_and("is_end").alias("is_leaf"),
    )
    members = shared.withColumn("has_tail", ~F.col("goes_on_shared")).drop("child")
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    subtree_window = bottom_up_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    contributions = {
        "saved_below": F.sum("saving").over(subtree_window),
        "holds_leaf": F.max(F.col("has_tail") | F.col("is_leaf")).over(subtree_window),
        "holds_child": F.col("has_tail")
        | F.lag("saving").over(bottom_up_window).isNotNull(),
    }
    return (
        members.join(node_stats.drop("digest"), ["conv_id", "depth"], "left")
        .withColumns(contributions)
        .groupBy("digest", "parent", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.count_if("holds_child").alias("n_children"),
            F.count_if("holds_leaf").alias("n_leaves"),
            F.sum("saved_below").alias("saved_tokens"),
            F.count_if("is_end").alias("n_ends"),
            F.expr("min(IF(is_end, conv_id, NULL)) AS first_end"),
            F.collect_set(_salt()).alias("salts"),
        )
    )
