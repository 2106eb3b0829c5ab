"""Tests for the corpus jobs and pipeline on sample data, edge-case rows and empty tables."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast import plain_sql
from shelfcast.llm import queries
from shelfcast.llm.byte_bpe import SPLIT_PATTERN, ByteVocabulary, encode
from shelfcast.llm.language_id import fit_language_model, identify_languages
from shelfcast.llm.licenses import scan_licenses
from shelfcast.llm.token_counts import PieceVocabulary, count_tokens
from shelfcast.llm.toxicity import ToxicityModel, score_toxicity
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_doc_order,
    generate_words,
    run_sql,
    write_corpus,
)
from tests.tables import read_table

DOCUMENT_JOBS = [
    queries.near_duplicates,
    queries.bpe_round_trip,
    queries.token_counts,
    queries.license_scan,
    queries.benchmark_leaks,
    queries.document_languages,
    queries.repeated_passages,
    queries.toxicity_scores,
    queries.language_model_scores,
]
CONVERSATION_JOBS = [queries.conversation_trie, queries.conversation_repairs]


def query_first_row(data_dir: str, sql: str, result_df) -> tuple:
    return tuple(
        run_sql(data_dir, sql, result=result_df.toArrow()).to_pylist()[0].values()
    )


@pytest.mark.parametrize("job", [queries.near_duplicates, queries.repeated_passages])
def test_job_matches_reference_sql(spark, sample_chain, job):
    assert_same_rows(
        job(spark, sample_chain),
        run_sql(sample_chain, plain_sql.render_statement(job.__name__)),
    )


def test_digests_and_token_counts_match_reference_tokenizers(spark, small_chain):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    texts = read_table(small_chain, "documents").sort_by("doc_id")["text"].to_pylist()
    ranks = ByteVocabulary.load().ranks
    tokenizer = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoded = zip(texts, map(tokenizer.encode_ordinary, texts))
    expected = [
        (len(ids), sha256_hex(" ".join(map(str, ids))), sha256_hex(text))
        for text, ids in encoded
    ]
    assert (
        collect_in_doc_order(
            queries.bpe_round_trip(spark, small_chain),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )
    counts = map(len, PieceVocabulary.load().model.encode(texts))
    expected = [
        (len(text.encode()), count, count > 4096) for text, count in zip(texts, counts)
    ]
    assert (
        collect_in_doc_order(
            queries.token_counts(spark, small_chain),
            "n_bytes",
            "n_tokens",
            "over_limit",
        )
        == expected
    )


def test_nearest_neighbours_meets_recall_target_on_sample(spark, sample_chain):
    recall_sql = """
        SELECT count(result.rank) / count(*) FROM (
            SELECT q.vec_id AS query_id, c.vec_id FROM embeddings q JOIN embeddings c ON q.vec_id != c.vec_id
            WHERE q.vec_id % 20 = 0
            QUALIFY rank() OVER (PARTITION BY q.vec_id ORDER BY list_dot_product(q.embedding, c.embedding) DESC) <= 20
        ) LEFT JOIN result USING (query_id, vec_id)"""
    assert query_first_row(
        sample_chain, recall_sql, queries.nearest_neighbours(spark, sample_chain)
    ) >= (0.9,)


def test_license_scan_flags_exactly_the_documents_with_license_text(
    spark, sample_chain
):
    counts_sql = """
        SELECT count(DISTINCT license), count_if(regexp_matches(text, '(?i)licens|rights reserved') != (dice > 0))
        FROM result JOIN documents USING (doc_id)"""
    assert query_first_row(
        sample_chain, counts_sql, queries.license_scan(spark, sample_chain)
    ) == (5, 0)


def test_benchmark_leaks_flags_exactly_the_contaminated_documents(spark, sample_chain):
    counts_sql = """
        SELECT bool_or(contaminated),
               count_if(contaminated != EXISTS (FROM benchmark b WHERE contains(lower(d.text), lower(b.text))))
        FROM result JOIN documents d USING (doc_id)"""
    assert query_first_row(
        sample_chain, counts_sql, queries.benchmark_leaks(spark, sample_chain)
    ) == (True, 0)


def test_language_id_meets_accuracy_target_on_held_out_documents(spark, sample_chain):
    metrics_sql = """
        SELECT avg((lang = lang_pred)::int), avg(rejected::int)
        FROM result JOIN documents USING (doc_id) WHERE held_out"""
    accuracy, rejection_rate = query_first_row(
        sample_chain, metrics_sql, queries.document_languages(spark, sample_chain)
    )
    assert accuracy > 0.98 and rejection_rate < 0.01


def test_toxicity_model_meets_f1_target_on_held_out_documents(spark, sample_chain):
    f1_sql = """
        SELECT 2 * sum(toxic * predicted) / sum(toxic + predicted)
        FROM result JOIN labels USING (doc_id) WHERE held_out"""
    assert query_first_row(
        sample_chain, f1_sql, queries.toxicity_scores(spark, sample_chain)
    ) > (0.85,)


@pytest.mark.parametrize(
    "job, fold, folds",
    [(queries.document_languages, 1, 3), (queries.toxicity_scores, 0, 5)],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, small_chain, tmp_path, job, fold, folds
):
    def corrupt_held_out_rows(table_name: str, **overrides) -> list[dict]:
        rows = read_table(small_chain, table_name).to_pylist()
        return [
            (
                row | overrides
                if zlib.crc32(str(row["doc_id"]).encode()) % folds == fold
                else row
            )
            for row in rows
        ]

    data_dir = write_corpus(
        tmp_path,
        documents=corrupt_held_out_rows("documents", lang="xx"),
        labels=corrupt_held_out_rows("labels", toxic=1),
    )
    assert_same_rows(job(spark, data_dir), job(spark, small_chain))


@pytest.mark.parametrize(
    "job",
    [
        *DOCUMENT_JOBS,
        *CONVERSATION_JOBS,
        queries.nearest_neighbours,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", DOCUMENT_JOBS)
def test_rows_with_null_values_are_preserved(spark, tmp_path, job):
    data_dir = write_corpus(
        tmp_path, documents=[{"doc_id": 1}, {}], benchmark=[{}], labels=[{}]
    )
    assert len(job(spark, data_dir).collect()) == 2


def test_row_wise_transforms_keep_edge_case_rows_and_overwrite_only_output_columns(
    spark,
):
    invalid_utf8_df = spark.sql("SELECT bigint(NULL), string(X'61FF62')")
    docs = (
        make_documents_df(spark, [*EDGE_CASE_TEXTS, "very long " * 100_000])
        .union(invalid_utf8_df)
        .union(invalid_utf8_df)
    )
    output_columns = ["token_ids", "n_tokens", "license", "lang_pred", "predicted"]
    docs = docs.withColumns(
        dict.fromkeys([*output_columns, "odd.name"], F.lit("own"))
        | {"lang": F.lit("aa")}
    )
    docs = count_tokens(encode(docs, ByteVocabulary.load()), PieceVocabulary.load())
    docs = identify_languages(scan_licenses(docs), fit_language_model(docs))
    rows = (
        score_toxicity(docs, ToxicityModel(np.array([1]), np.array([1.0]), 0.0))
        .drop("text")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    assert all(
        row["odd.name"] == "own" and "own" not in [row[name] for name in output_columns]
        for row in rows
    )
    [null_text_row] = [row for row in rows if row.doc_id == 0]
    assert [null_text_row[name] for name in output_columns] == [[], 0, None, "und", 1]


def test_each_pipeline_stage_removes_expected_documents(spark, tmp_path):
    rng = random.Random(11)
    clean_texts = [" ".join(generate_words(rng, 150)) for _ in range(40)]
    item, unique_text = (" ".join(generate_words(rng, length)) for length in (30, 100))
    passage = " ".join(clean_texts[1].split()[:60])
    foreign_text = "это совсем другой язык"
    near_duplicate = clean_texts[0].upper() + " more"
    leaked_text = f"{clean_texts.pop()} {item}"
    dirty_texts = [
        foreign_text,
        None,
        near_duplicate,
        f"{unique_text} {passage}",
        passage,
        leaked_text,
    ]
    rows = [
        {"doc_id": i, "text": text, "lang": "aa" if i < 30 else None}
        for i, text in enumerate(clean_texts + dirty_texts)
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[*rows, rows[5], {"text": unique_text}],
        benchmark=[{"item_id": 1, "text": item}],
    )
    result_df = corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.columns == corpus_pipeline.DOCUMENT_COLUMNS for df in stage_dfs)
    retained_ids = [
        collect_in_doc_order(df.where("doc_id >= 39"), "doc_id") for df in stage_dfs
    ]
    assert retained_ids == [[41, 42, 43, 44], [42, 43, 44], [42, 44], [42]]
    assert collect_in_doc_order(stage_dfs[-1], "text", "lang") == [
        (text, "aa") for text in [*clean_texts, f"{unique_text} "]
    ]
    assert collect_in_doc_order(result_df, "round_trip_ok") == [True] * 40
