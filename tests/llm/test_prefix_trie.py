"""Tests for the prefix trie against an in-memory reference implementation. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.count_min import build_count_min_sketch
from shelfcast.llm.prefix_trie import build_prefix_trie, with_last_turns
from tests.comparison import values
from tests.llm.conversations import build_reference_trie, make_conversations_df
from tests.llm.corpus import SCHEMAS


def collect_node_rows(trie) -> list[tuple]:
    return sorted(map(tuple, trie.nodes_with_end_digests().drop("n_ends").collect()))


@pytest.mark.parametrize("max_sketch_width", [1, 700, 1 << 20])
def test_nodes_match_reference_regardless_of_sketch_width(spark, max_sketch_width):
    rng = random.Random(3)
    sample_turns = [
        ("user", "Hi"),
        ("user", "Hi!"),
        ("assistant", "Hi"),
        ("userH", "i"),
        ("", ""),
        ("user", "日本😀" * 3),
    ]
    ids = rng.sample(range(-300_000, 300_000), 450)
    conversations = {
        conv_id: rng.choices(sample_turns, k=rng.randint(0, 9)) for conv_id in ids[:300]
    }
    conversations |= dict.fromkeys(ids[300:448], sample_turns[:3])
    conversations |= {
        ids[448]: sample_turns * 200,
        ids[449]: [*sample_turns * 150, ("user", "long " * 100_000)],
    }
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in ids * 2], "conv_id long"
    )
    trie = build_prefix_trie(
        make_conversations_df(spark, conversations),
        conv_ids_df,
        max_sketch_width=max_sketch_width,
    )
    assert collect_node_rows(trie) == build_reference_trie(conversations)

    min_id_by_turns = {
        tuple(turns): conv_id
        for conv_id, turns in sorted(conversations.items(), reverse=True)
    }
    canonical_id_pairs = sorted(
        (conv_id, min_id_by_turns[tuple(turns)])
        for conv_id, turns in conversations.items()
    )
    assert values(trie.copies(), "conv_id", "copy_of") == [
        pair for pair in canonical_id_pairs if pair[0] != pair[1]
    ]


def test_nearly_all_unique_suffix_nodes_bypass_aggregation(spark):
    turns = spark.range(20_000).selectExpr(
        "id DIV 10 AS conv_id",
        "id % 10 AS turn",
        "'user' AS role",
        "IF(id % 10 = 0, 'Hello', string(id)) AS text",
    )
    trie = build_prefix_trie(turns)
    assert trie.nodes.count() == 2 + 18_000
    assert trie.grouped.count() < 2 + 0.02 * 18_000


def test_union_of_aggregated_inputs_does_not_split_conversations(spark):
    def make_turns_df(turn: int, num_conversations: int):
        conv_ids_df = (
            spark.range(num_conversations)
            .select(F.expr(f"id % {num_conversations} AS conv_id"))
            .distinct()
        )
        return conv_ids_df.selectExpr(
            "conv_id", f"{turn} AS turn", "'user' AS role", "'Hi' AS text"
        )

    nodes = build_prefix_trie(
        make_turns_df(0, 50_000).union(make_turns_df(1, 50))
    ).nodes
    assert values(nodes, "depth", "n_convs") == [(0, 50_000), (1, 50_000), (2, 50)]


def test_count_min_sketch_has_no_false_negatives_for_duplicate_digests(spark):
    digests_df = spark.range(30_000, numPartitions=5).selectExpr(
        "id % 25000 AS key", "unhex(md5(string(key))) AS digest"
    )
    flagged_keys = set(
        values(
            digests_df.where(
                build_count_min_sketch(digests_df, "digest").may_repeat("digest")
            ),
            "key",
        )
    )
    assert flagged_keys >= set(range(5000)) and len(flagged_keys) < 5400


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, None, None, None),
        (1, 5, "user", "b"),
        (1, 5, "user", "a"),
        (2, 7, "user", "a"),
        (2, 7, "user", "b"),
        (2, 0, "", ""),
        (3, 1, "user", "a"),
        (3, 1, "user", "a"),
        (None, 1, "user", "a"),
    ]
    turns = spark.createDataFrame(rows, SCHEMAS["conversations"])
    turns = turns.withColumns(
        dict.fromkeys(["depth", "digest", "tokens", "odd.name"], F.lit("own"))
    )
    nodes = with_last_turns(build_prefix_trie(turns, tokens=F.lit(10)).nodes, turns)
    actual = values(nodes, "conv_id", "depth", "n_convs", "saved_tokens", "role")
    first_conv_nodes = [
        (1, 0, 3, 30, None),
        (1, 1, 2, 30, ""),
        (1, 2, 2, 20, "user"),
        (1, 3, 2, 10, "user"),
    ]
    assert actual == [*first_conv_nodes, (3, 1, 1, 0, "user"), (3, 2, 1, 0, "user")]


@pytest.mark.parametrize("conversations", [{}, {7: [("user", "Alone")]}])
def test_empty_and_single_conversation_inputs_match_reference(spark, conversations):
    assert collect_node_rows(
        build_prefix_trie(make_conversations_df(spark, conversations))
    ) == build_reference_trie(conversations)
