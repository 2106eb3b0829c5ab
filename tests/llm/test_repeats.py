"""Tests for repeated passage removal against a brute-force n-gram reference."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import key_exchange
from shelfcast.llm.repeats import find_longest_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_doc_order,
    generate_words,
)


def extract_ngrams(text: str | None, length: int) -> list[tuple]:
    words = (text or "").encode().split()
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build texts from spans of a shared word list, ranging from well below to well above the window size."""
    rng = random.Random(8)
    words = generate_words(rng, 3000)

    def generate_text() -> str:
        starts = (rng.randrange(len(words)) for _ in range(rng.randint(1, 5)))
        return "\n".join(
            " ".join(words[start : start + rng.choice([4, 10, 19, 20, 21, 90])])
            for start in starts
        )

    return [
        *(generate_text() for _ in range(80)),
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, 50_000)),
    ]


@pytest.mark.parametrize(
    "window, block_bytes", [(20, 20_000), (50, 1 << 20), (1, 1 << 20)]
)
def test_removes_all_words_in_previously_seen_ngrams(spark, texts, window, block_bytes):
    seen, expected = set(), []
    for text in texts:
        words, removed = (text or "").encode().split(), set()
        for start, ngram in enumerate(extract_ngrams(text, window)):
            removed.update(range(start, start + window) if ngram in seen else ())
            seen.add(ngram)
        expected.append(
            (
                len(words),
                len(removed),
                [word for i, word in enumerate(words) if i not in removed],
            )
        )

    cleaned_df = remove_repeats(
        make_documents_df(spark, texts), window, block_bytes=block_bytes
    )
    actual = collect_in_doc_order(cleaned_df, "n_words", "n_removed", "text")
    assert [
        (*counts, (text or "").encode().split()) for *counts, text in actual
    ] == expected


def test_handles_whitespace_nulls_duplicate_rows_missing_ids_and_column_collisions(
    spark,
):
    rows = [
        (None, "a b c!"),
        (None, "a b c"),
        (2, " é\n\na b  c\ty\n"),
        (1, "a b c"),
        (1, "a b c"),
        (3, None),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "*", "'own' AS block", "'old' AS n_words"
    )
    cleaned_df = remove_repeats(docs_df, window=3)
    assert cleaned_df.columns == [
        "doc_id",
        "text",
        "block",
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    assert sorted(cleaned_df.collect(), key=str) == [
        (1, "", "own", 3, 3, [(0, 3)]),
        (1, "a b c", "own", 3, 0, []),
        (2, " é\n\ny\n", "own", 5, 3, [(1, 4)]),
        (3, None, "own", 0, 0, []),
        (None, "", "own", 3, 3, [(0, 3)]),
        (None, "a b c!", "own", 3, 0, []),
    ]


def test_relayed_key_exchange_matches_direct_exchange(spark, texts, monkeypatch):
    docs_df = make_documents_df(spark, texts)
    docs_df = docs_df.union(
        docs_df.where("doc_id < 40").withColumn("doc_id", F.lit(None))
    )
    direct_rows = remove_repeats(docs_df, block_bytes=6000).collect()
    monkeypatch.setattr(key_exchange, "DIRECT_BLOCKS", 1)
    assert sorted(
        remove_repeats(docs_df, block_bytes=6000).collect(), key=str
    ) == sorted(direct_rows, key=str)


def test_all_levels_reuse_one_text_shuffle(spark, texts):
    cleaned_df = remove_repeats(make_documents_df(spark, texts))
    cleaned_df.collect()
    assert (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 3
    )


def test_longest_repeats_doubles_window_until_no_ngram_repeats(spark, texts):
    expected, length = {}, 5
    while length < 400:
        counts = Counter(
            ngram for text in texts[:-1] for ngram in extract_ngrams(text, length)
        )
        doc_ids = [
            i
            for i, text in enumerate(texts[:-1])
            if any(counts[ngram] > 1 for ngram in extract_ngrams(text, length))
        ]
        expected, length = expected | dict.fromkeys(doc_ids, length), 2 * length
    assert (
        dict(find_longest_repeats(make_documents_df(spark, texts[:-1])).collect())
        == expected
    )
