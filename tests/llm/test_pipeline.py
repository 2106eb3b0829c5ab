"""Tests for pipeline stages on edge-case rows, resuming a failed run, and the CLI."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm.__main__ import main
from shelfcast.llm.near_duplicates import drop_near_duplicates
from tests.llm.corpus import (
    SCHEMAS,
    make_documents_df,
    collect_in_doc_order,
    generate_words,
    write_corpus,
)

CONFLICTING_COLUMN_NAMES = [
    "rejected",
    "lang_pred",
    "kept",
    "rows",
    "n_removed",
    "block",
    "item_id",
    "decoded",
    "odd.name",
]


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("language_id", [1, 1, 2, 3, 6, None]),
        ("near_dedup", [1, 3, 4, 5, 6]),
        ("substring_dedup", [1, 3, 4, 5, 6, None]),
        ("decontamination", [1, 1, 2, 4, 5, 6, None]),
        ("byte_bpe", [1, 1, 2, 3, 4, 5, 6, None]),
    ],
)
def test_stage_handles_nulls_duplicates_ties_long_texts_and_conflicting_columns(
    spark, tmp_path, name, survivors
):
    rng = random.Random(12)
    duplicate_text, leaked_text, long_text, unique_text = (
        " ".join(generate_words(rng, length)) for length in (200, 200, 60_000, 200)
    )
    texts = [
        (1, duplicate_text),
        (1, duplicate_text),
        (2, duplicate_text),
        (3, leaked_text),
        (4, None),
        (5, ""),
        (6, long_text),
    ]
    rows = [
        *((doc_id, text, "aa", "web", 0) for doc_id, text in texts),
        (None, unique_text, None, None, None),
    ]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(2)
    docs = docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("own")))
    data_dir = write_corpus(
        tmp_path, benchmark=[{"item_id": 1, "text": leaked_text[:300]}]
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)
    assert Counter(row.doc_id for row in result_df.collect()) == Counter(survivors)
    assert (
        name == "byte_bpe"
        or result_df.dtypes == docs.drop(*CONFLICTING_COLUMN_NAMES).dtypes
    )


def test_unlabelled_corpus_passes_language_id_with_warning(spark):
    docs = spark.createDataFrame(
        [(1, "Some text", None, None, 9), (2, "42", None, None, 2)],
        SCHEMAS["documents"],
    )
    with pytest.warns(UserWarning, match="no document has a language"):
        assert collect_in_doc_order(
            corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id", "lang"
        ) == [(1, "und")]


def test_drop_near_duplicates_preserves_columns_and_column_order(spark):
    docs = make_documents_df(spark, ["a b", "A b", "c"]).select(
        *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES), "*"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_in_doc_order(deduplicated_df, "text", "kept") == [
        ("a b", "own"),
        ("c", "own"),
    ]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def drop_first(spark, docs, data_dir):
        calls.append("drop_first")
        return docs.where("doc_id > 0")

    def fail_once_then_uppercase(spark, docs, data_dir):
        calls.append("shout")
        return docs.withColumn(
            "text",
            (
                F.upper("text")
                if len(calls) > 2
                else F.raise_error("stopped").cast("string")
            ),
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("drop_first", drop_first), ("shout", fail_once_then_uppercase)],
    )
    input_dir = write_corpus(
        tmp_path, documents=[{"doc_id": i, "text": "a"} for i in range(3)]
    )
    output_dir = tmp_path / "out"
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    make_documents_df(spark, ["half written"]).write.parquet(
        str(output_dir / "shout"), mode="append"
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, input_dir, str(output_dir))
    for _ in range(2):
        assert collect_in_doc_order(
            corpus_pipeline.run(spark, input_dir, str(output_dir), resume=True), "text"
        ) == ["A", "A"]
    assert calls == ["drop_first", "shout", "shout"]


def test_cli_exports_job_result(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=[{"doc_id": 1, "text": "Licensed under the MIT License."}]
    )
    main(["license_scan", "--data-dir", data_dir, "--export", str(tmp_path / "out")])
    assert collect_in_doc_order(
        spark.read.parquet(str(tmp_path / "out")), "license"
    ) == ["MIT"]
