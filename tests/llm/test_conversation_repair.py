"""Tests for conversation repair against a reference search over edit scripts. All chat turns are synthetic."""

from __future__ import annotations

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import conversation_repair
from shelfcast.llm.conversation_repair import (
    EditPathSearch,
    RepairCosts,
    encode_turn_kind,
    plan_repairs,
    apply_repairs,
    summarize_repairs,
)
from tests.llm.conversations import (
    find_violations,
    compute_reference_repair,
    compute_reference_summary,
    sha256,
    make_conversations_df,
)
from tests.llm.corpus import SCHEMAS

ROLES = [
    "user",
    "user",
    "assistant",
    "assistant",
    "system",
    "tool",
    "agent",
    "User",
    "",
]


def generate_turns(rng: random.Random, count: int) -> list[tuple[str, str]]:
    suffixes = [".", "!", "? \n", ".", ".", "", ".\xa0"]
    texts = [f"{rng.randrange(3 * count)}{rng.choice(suffixes)}" for _ in range(count)]
    return [
        (rng.choice(ROLES), text if rng.random() > 0.1 else rng.choice(["", " \t"]))
        for text in texts
    ]


def least_audit(turns: list[tuple[str, str]], search: EditPathSearch) -> str:
    return search.least_audit(
        [
            encode_turn_kind(role, violation)
            for (role, _), violation in zip(turns, find_violations(turns))
        ]
    )


def test_all_short_conversations_get_lexicographically_smallest_min_cost_audit():
    search = EditPathSearch(RepairCosts())
    kinds = list(product(["system", "user", "assistant", "tool"], ["{}.", "{}", ""]))
    for sequence in (
        sequence for length in range(4) for sequence in product(kinds, repeat=length)
    ):
        turns = [
            (role, text.format(index)) for index, (role, text) in enumerate(sequence)
        ]
        assert least_audit(turns, search) == compute_reference_repair(turns)[1]


@pytest.mark.parametrize("window_rows", [1, 7, 1000])
def test_audit_is_independent_of_window_size(monkeypatch, window_rows):
    monkeypatch.setattr(conversation_repair, "WINDOW_ROWS", window_rows)
    for seed in range(20):
        turns = generate_turns(random.Random(seed), 25)
        assert (
            least_audit(turns, EditPathSearch(RepairCosts()))
            == compute_reference_repair(turns)[1]
        )


def test_summaries_and_repaired_turns_match_reference(spark):
    rng = random.Random(1)
    conversations = {
        conv_id: generate_turns(rng, rng.randint(1, 12)) for conv_id in range(300)
    }
    edits_df = plan_repairs(make_conversations_df(spark, conversations))
    expected = [
        (conv_id, *compute_reference_summary([], turns))
        for conv_id, turns in conversations.items()
    ]
    assert sorted(summarize_repairs(edits_df).collect()) == expected

    repaired_df = apply_repairs(edits_df)
    expected = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in compute_reference_repair(turns)[2]
    ]
    assert [
        (row.conv_id, row.role, row.text) for row in sorted(repaired_df.collect())
    ] == expected


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    long_text = "very long " * 200_000 + "."
    rows = [
        (1, 9, "assistant", "B"),
        (1, 4, "user", "A."),
        (1, 4, "user", "A."),
        (1, None, None, None),
        (2, 0, "user", long_text),
        (2, 0, "system", "S."),
        (None, None, None, "Who?"),
    ]
    turns_df = spark.createDataFrame(rows, SCHEMAS["conversations"])
    turns_df = turns_df.withColumns(
        dict.fromkeys(["fault", "copy", "cost", "odd.name"], F.lit("own"))
    )
    assert summarize_repairs(plan_repairs(turns_df)).orderBy("conv_id").collect() == [
        (None, 0, 0, 0, 0, 0, 4, "D", sha256("")),
        (1, 4, 1, 1, 1, 2, 11, "DKDK", sha256("user:A.\nassistant:B")),
        (
            2,
            0,
            0,
            0,
            0,
            0,
            3,
            "KKI",
            sha256(f"system:S.\nuser:{long_text}\nassistant:"),
        ),
    ]
    assert summarize_repairs(plan_repairs(turns_df.limit(0))).collect() == []


def test_repairs_very_long_conversation_as_single_group(spark):
    turns_df = spark.range(100_000).where("id != 70000")
    turns_df = turns_df.selectExpr(
        "1L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role"
    )
    [summary] = summarize_repairs(
        plan_repairs(turns_df.withColumn("text", F.expr("turn || '.'")))
    ).collect()
    assert (summary.gaps, summary.illegal, summary.cost) == (1, 1, 3)
    assert summary.audit == "K" * 70_000 + "I" + "K" * 29_999


def test_custom_costs_change_selected_edits():
    assert least_audit([("system", "S.")], EditPathSearch(RepairCosts())) == "D"
    assert (
        least_audit([("system", "S.")], EditPathSearch(RepairCosts(insert=1))) == "KII"
    )
    with pytest.raises(ValueError, match="at least 1"):
        RepairCosts(insert=0)
