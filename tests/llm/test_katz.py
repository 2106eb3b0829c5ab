"""Tests for the Katz backoff model against a recursive reference implementation. All text is synthetic."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfcast.llm import sharded_tables
from shelfcast.llm.katz import (
    RESERVED_MASS,
    KatzModel,
    fit_katz_model,
    good_turing_discounts,
    score_texts,
)
from shelfcast.llm.packed_rows import (
    count_by_key,
    sort_by_key,
    pack_rows,
    ranks,
    sum_rows_by_key,
    unpack_rows,
    lookup_values,
)
from shelfcast.llm.queries import language_model_scores
from shelfcast.llm.sharded_tables import ShardLayout
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_doc_order,
    generate_words,
)
from tests.tables import read_table

START, END = "<start>", "<end>"


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


def extract_trigrams(text: str | None) -> list[tuple]:
    tokens = [START, START, *tokenize(text)]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class ReferenceKatzModel:
    """Dictionary-based implementation of the standard Katz backoff recursion."""

    def __init__(self, texts: list[str | None]):
        self.after = defaultdict(Counter)
        for *history, word in (
            trigram for text in texts for trigram in extract_trigrams(text)
        ):
            for start in range(3):
                self.after[tuple(history[start:])][word] += 1
        count_of_counts = Counter(
            (len(history), count)
            for history, word_counts in self.after.items()
            for count in word_counts.values()
        )
        self.factors = [
            good_turing_discounts(np.array([count_of_counts[n, c] for c in range(7)]))
            for n in range(3)
        ]
        self.totals = {
            history: word_counts.total() + RESERVED_MASS
            for history, word_counts in self.after.items()
        }
        self.left_over = cache(self.left_over)

    def probability(self, history: tuple, word) -> float:
        if count := self.after[history][word]:
            return (
                count * self.factors[len(history)][min(count, 6)] / self.totals[history]
            )
        if not history:
            return self.left_over((), ())
        backoff_weight = self.left_over(history, history) / self.left_over(
            history, history[1:]
        )
        return backoff_weight * self.probability(history[1:], word)

    def left_over(self, history: tuple, scoring_history: tuple) -> float:
        return 1 - math.fsum(
            self.probability(scoring_history, word)
            for word in list(self.after[history])
        )

    def describe(self, text: str | None) -> tuple:
        unigram_counts = self.after[()]
        tokens = tokenize(text)
        smoothed_total = unigram_counts.total() + 0.1 * (len(unigram_counts) + 1)
        base_score = sum(
            math.log10((unigram_counts[token] + 0.1) / smoothed_total)
            for token in tokens
        )
        score = sum(
            math.log10(self.probability(trigram[:2], trigram[2]))
            for trigram in extract_trigrams(text)
        )
        return pytest.approx(
            (
                len(tokens),
                sum(token in unigram_counts for token in tokens),
                base_score,
                score,
            ),
            rel=1e-9,
            abs=1e-9,
        )


def collect_scores(scores_df) -> list[tuple]:
    return collect_in_doc_order(scores_df, "n_tokens", "n_known", "base_score", "score")


def generate_texts(seed: int, count: int, vocabulary: int = 400) -> list[str]:
    words = generate_words(random.Random(0), vocabulary)
    rng = random.Random(seed)
    weights = [1 / rank for rank in range(1, vocabulary + 1)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 60)))
        for _ in range(count)
    ]


def test_job_matches_reference_model_and_beats_baseline_on_held_out_texts(
    spark, small_chain
):
    rows = read_table(small_chain, "documents").sort_by("doc_id").to_pylist()
    held_out = [zlib.crc32(str(row["doc_id"]).encode()) % 10 == 0 for row in rows]
    reference = ReferenceKatzModel(
        [row["text"] for row, is_held_out in zip(rows, held_out) if not is_held_out]
    )
    scores_df = language_model_scores(spark, small_chain)
    assert collect_scores(scores_df) == [
        reference.describe(row["text"]) for row in rows
    ]
    assert collect_in_doc_order(scores_df, "held_out", "train_tokens") == [
        (is_held_out, reference.after[()].total()) for is_held_out in held_out
    ]
    assert (
        scores_df.where("held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]
    )


def test_multi_hop_shuffle_matches_reference_scores_and_splits_skewed_bigram(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sharded_tables, "MAX_FAN_OUT", 8)
    skewed_texts = [
        " ".join(f"{word} of the" for word in generate_words(random.Random(seed), 40))
        for seed in range(60)
    ]
    train_texts = [
        *generate_texts(1, 150),
        *skewed_texts,
        *EDGE_CASE_TEXTS[::2],
        *["the same row again"] * 50,
    ]
    texts = [
        *train_texts,
        *generate_texts(2, 30),
        *EDGE_CASE_TEXTS,
        "unknown of the same row twice",
        " ".join(generate_texts(3, 300)),
    ]
    fit_katz_model(
        make_documents_df(spark, train_texts), str(tmp_path), block_tokens=400
    )

    model = KatzModel(spark, str(tmp_path))
    reference = ReferenceKatzModel(train_texts)
    assert ShardLayout.cut_at(model.summary.bounds).hops == 2
    assert (
        max(len(unpack_rows(shard.rows)[0]) for shard in model.trigrams.collect()) < 800
    )
    docs = make_documents_df(spark, texts).withColumns(
        dict.fromkeys(["score", "shard", "odd.name"], F.lit("own"))
    )
    assert collect_scores(score_texts(docs, model, block_tokens=700)) == list(
        map(reference.describe, texts)
    )


def test_conditional_probabilities_sum_to_one():
    reference = ReferenceKatzModel(
        [*generate_texts(4, 200, vocabulary=150), *["always the same"] * 20]
    )
    words = [*reference.after[()], "unknown"]
    for history in [
        *list(reference.after)[:300],
        (b"always", b"the"),
        ("unknown", "unknown"),
        (),
    ]:
        assert math.fsum(
            reference.probability(history, word) for word in words
        ) == pytest.approx(1, abs=1e-12)


def test_discounted_mass_equals_good_turing_unseen_mass():
    count_of_counts = np.array([0, 2000, 450, 190, 105, 68, 48])
    discounts = good_turing_discounts(count_of_counts)
    assert discounts[1] == pytest.approx(
        (2 * 450 / 2000 - 6 * 48 / 2000) / (1 - 6 * 48 / 2000)
    )
    assert (1 - discounts) * np.arange(7) @ count_of_counts == pytest.approx(2000)
    assert good_turing_discounts(np.array([0, 2000, 450, 190, 900, 0, 0]))[
        2:4
    ] == pytest.approx([0.487179, 1], 1e-5)
    assert good_turing_discounts(np.array([0, 0, 9, 0])) == pytest.approx(
        [1, 0.5, 0.75, 1]
    )


def test_empty_model_scores_all_rows_and_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_katz_model(empty_df)
    docs = spark.createDataFrame(
        [(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string"
    )
    scores = sorted(score_texts(docs, model).collect(), key=lambda row: row.n_tokens)
    assert scores == [(None, 1, 0, 0, 0, 1), (1, 3, 0, 0, 0, 1), (1, 3, 0, 0, 0, 1)]
    assert score_texts(empty_df, model).collect() == []


@pytest.mark.parametrize("shards", [1, 1024, 1025, 3_000_000])
def test_fan_out_is_bounded_regardless_of_shard_count(shards):
    keys = np.random.default_rng(0).integers(2**63, size=50_000)
    messages = list(ShardLayout.even(shards).parcels(0, [keys]))
    assert len(messages) <= sharded_tables.MAX_FAN_OUT
    assert np.concatenate(
        [unpack_rows(message["rows"])[0] for message in messages]
    ).tolist() == sorted(keys)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 255, 256, 2**35, 2**40])] * 4)))
def test_packed_rows_round_trip_and_support_aggregation_and_lookup_by_key(rows):
    columns = list(np.array(rows, np.int64).reshape(-1, 4).T)
    sorted_columns = sort_by_key([*columns, columns[3] / 3], 3)
    assert all(
        map(np.array_equal, unpack_rows(pack_rows(sorted_columns, 3)), sorted_columns)
    )
    totals = Counter()
    for *key, value in rows:
        totals[tuple(key)] += value
    assert list(zip(*sum_rows_by_key(columns, 3))) == sorted(
        (*key, total) for key, total in totals.items()
    )
    assert lookup_values(sum_rows_by_key(columns, 3), columns[1:]).tolist() == [
        totals[row[1:]] for row in rows
    ]
    assert list(zip(*count_by_key(columns))) == sorted(
        (*row, count) for row, count in Counter(rows).items()
    )
    assert ranks(columns).tolist() == list(map(sorted(set(rows)).index, rows))
