"""Tests for benchmark contamination detection. All questions and documents are synthetic."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from corpus_pipeline import drop_benchmark_leaks
from shelfcast.llm import decontamination, latent_space
from shelfcast.llm.decontamination import (
    weighted_lcs,
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from shelfcast.llm.latent_space import (
    PASSAGE_WORDS,
    Passages,
    fit_latent_space,
    right_singular_vectors,
)
from shelfcast.llm.words import tokenize_normalized
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_in_doc_order,
    generate_words,
)


def test_detects_copies_excerpts_and_paraphrases_with_more_items_than_latent_dimensions(
    spark,
):
    rng = random.Random(6)
    vocabulary = generate_words(rng, 20_000)
    cum_weights = np.cumsum(1 / np.arange(1, len(vocabulary) + 1)).tolist()

    def sample_words(length: int) -> list[str]:
        return rng.choices(vocabulary, cum_weights=cum_weights, k=length)

    items = [sample_words(rng.randint(15, 120)) for _ in range(400)]
    copies = [[word.upper() + "," for word in item] for item in items[:150]]
    paraphrases = [
        [sample_words(1)[0] if i % 6 == 3 else word for i, word in enumerate(item)]
        for item in items[150:300]
    ]
    partial_copies = [
        item[10:40] if len(item) > 110 else paraphrase
        for item, paraphrase in zip(items[150:], paraphrases)
    ]
    short_fragments = [item[2:6] for item in items[300:]]
    texts = [
        " ".join(sample_words(rng.randint(0, 200)) + part + sample_words(40))
        for part in copies + partial_copies + short_fragments
    ]
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    docs = make_documents_df(spark, [*texts, " ".join(sample_words(100_000))])
    matched_pairs = {
        (leak.doc_id, leak.item_id)
        for leak in find_leaks(docs, benchmark, block_bytes=120_000).collect()
    }
    assert {(i, i) for i in range(150)} <= matched_pairs <= {(i, i) for i in range(300)}
    assert len(matched_pairs) >= 150 + 0.95 * 150


def test_detects_long_quotes_and_full_items_regardless_of_term_weights(spark):
    rng = random.Random(16)
    common_words = generate_words(rng, 60)
    rare_words = generate_words(rng, 20_000, "qrstuvwxyz")
    items, texts, lengths = [], [], []
    for length in range(5, 21):
        for offset in range(64) if length >= 15 else [41]:
            quote = rng.sample(common_words, length)
            context = rng.choices(rare_words, k=63 if length >= 15 else 0)
            insert_pos = offset * 27 % 64
            items.append(" ".join(context[:insert_pos] + quote + context[insert_pos:]))
            texts.append(
                " ".join(
                    rng.choices(rare_words, k=offset)
                    + quote
                    + rng.choices(rare_words, k=offset % 3 * 30)
                )
            )
            lengths.append(length)
    quote_halves = [" ".join(quote[:10]), " ".join(quote[10:])]
    benchmark = spark.createDataFrame(
        list(enumerate(items)), "item_id long, text string"
    )
    leaks = find_leaks(
        make_documents_df(spark, texts + quote_halves), benchmark
    ).collect()
    true_positives = [leak for leak in leaks if leak.doc_id == leak.item_id]
    hits_by_length = Counter(lengths[leak.doc_id] for leak in true_positives)
    assert [hits_by_length[length] for length in range(5, 21)] == [1] * 10 + [0] + [
        64
    ] * 5
    assert all(
        0 < leak.cosine <= 1 and 0 < leak.overlap <= 1 for leak in true_positives
    )
    assert [leak.doc_id for leak in leaks if leak.item_id == len(items) - 1] == [
        len(items) - 1
    ]


def test_items_with_few_words_match_by_characters_when_long_enough(spark):
    items = [
        (0, "哪条河流经过七座城堡？", "维尔玛河"),
        (1, "แม่น้ำสายใดไหลผ่านปราสาทเจ็ดแห่ง", "เวลมาร์"),
        (2, "Define glacial sedimentation", None),
        (3, "春になると、川は、山から、どこへ、流れますか", None),
        (4, "Thank you", None),
    ]
    texts = [
        "老师问哪条河流经\n过七座城堡答案是维尔玛河吧",
        "ครูถามว่าแม่น้ำสายใดไหลผ่านปราสาทเจ็ดแห่งในภาคเหนือ",
        "Task two: DEFINE glacial, sedimentation!",
        "では春になると川は山からどこへ流れますかと聞いた",
        "Thank you. 哪条河流经过八座城堡 define glacial",
        "sedimentation",
    ]
    benchmark = spark.createDataFrame(
        items, "item_id long, text string, solution string"
    )
    leaks = find_leaks(
        make_documents_df(spark, texts + EDGE_CASE_TEXTS), benchmark, answer="solution"
    )
    assert collect_in_doc_order(leaks.where("NOT is_leak"), "doc_id", "item_id") == [
        (4, 4)
    ]
    actual = collect_in_doc_order(
        leaks.where("is_leak"),
        "doc_id",
        "item_id",
        "overlap",
        "answer_found",
        "near_word",
    )
    assert actual == [
        (0, 0, 1, True, 0),
        (1, 1, 1, False, 0),
        (2, 2, 1, True, 2),
        (3, 3, 1, True, 0),
    ]


def test_short_question_is_a_leak_with_its_answer_and_a_short_match_otherwise(spark):
    items = [
        (1, "Who wrote Hamlet?", "The English playwright William Shakespeare did"),
        (2, "2 + 2", "4"),
    ]
    cases = {
        "Who wrote Hamlet? The English playwright William Shakespeare did.": (True, 0),
        f"Who wrote Hamlet {'so ' * 99} Q: who wrote HAMLET\nA: {items[0][2]}": (
            True,
            0,
        ),
        "Who wrote Hamlet? I forget who wrote Hamlet, but 2 + 2 = 4.": (False, 2),
        "Who wrote Hamlets? 22 + 2": (False, 0),
    }
    docs = make_documents_df(spark, cases)
    benchmark = spark.createDataFrame(items, "item_id long, text string, answer string")
    flagged_df = flag_contaminated(docs, find_leaks(docs, benchmark, answer="answer"))
    assert collect_in_doc_order(flagged_df, "contaminated", "short_matches") == list(
        cases.values()
    )


def test_retrieval_matches_brute_force_comparison(spark):
    rng = random.Random(4)
    items = [generate_words(rng, rng.randint(15, 40)) for _ in range(25)]

    def replace_words(item: list[str], rate: float) -> list[str]:
        return [
            generate_words(rng, 1, "qrstuvw")[0] if rng.random() < rate else word
            for word in item
        ]

    def lcs_ratio(item: list[str], text: list[str]) -> float:
        curr_row = [0] * (len(text) + 1)
        for item_word in item:
            prev_row, curr_row = curr_row, [0]
            for j, text_word in enumerate(text):
                curr_row.append(
                    max(
                        curr_row[-1],
                        prev_row[j + 1],
                        prev_row[j] + (item_word == text_word),
                    )
                )
        return curr_row[-1] / len(item)

    texts = [
        generate_words(rng, 20) + replace_words(item, rate)
        for item in items
        for rate in (0, 0.1, 0.2, 0.8, 1)
    ]
    ratios = {
        (doc_id, item_id): lcs_ratio(item, text)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    benchmark = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), "item_id long, text string"
    )
    matched_pairs = {
        leak[:2]
        for leak in find_leaks(
            make_documents_df(spark, map(" ".join, texts)), benchmark
        ).collect()
    }
    # The reference LCS ratios are unweighted, so they only give bounds on the weighted matches.
    assert (
        {pair for pair in ratios if ratios[pair] >= 0.7}
        <= matched_pairs
        <= {pair for pair in ratios if ratios[pair] > 0.35}
    )


def test_benchmark_block_size_does_not_affect_leaks_or_scan_count(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "SLAB_BYTES", 600_000)
    rng = random.Random(9)
    items = [" ".join(generate_words(rng, 30)) for _ in range(40)]
    filler = " ".join(generate_words(rng, 6000))
    benchmark = spark.createDataFrame(
        [*enumerate(items), (40, None)], "item_id long, text string"
    )
    docs = make_documents_df(
        spark, [*(f"{filler} {item}" for item in items), *EDGE_CASE_TEXTS]
    ).coalesce(1)

    def run_search(block_bytes: int) -> tuple[list[tuple], int]:
        scan_counter = spark.sparkContext.accumulator(0)

        def record_scan(batches):
            scan_counter.add(1)
            return batches

        leaks = find_leaks(
            docs.mapInArrow(record_scan, docs.schema),
            benchmark,
            block_bytes=block_bytes,
        )
        return sorted(leaks.collect()), scan_counter.value

    leaks, scan_count = run_search(1 << 20)
    assert [leak[:2] for leak in leaks] == [(i, i) for i in range(40)]
    assert scan_count == 3
    assert run_search(400) == (leaks, scan_count)


def test_loose_paraphrase_requires_answer_and_edge_case_rows_are_handled(spark):
    question = "Which winding river carries melted glacier water past seven ruined castles toward our northern harbour"
    paraphrase = "Name the winding river that takes melted glacier water by seven old castles to the harbour."
    items = [
        (2, question, "The Velmar"),
        *[(1, question, "the Velmar")] * 2,
        (3, None, "x"),
        (4, "one", None),
    ]
    benchmark = spark.createDataFrame(
        items, "item_id long, text string, solution string"
    )
    docs = make_documents_df(
        spark,
        [
            f"{paraphrase} It is the Velmar.",
            paraphrase,
            "We sailed the Velmar.",
            *EDGE_CASE_TEXTS,
        ],
    )
    docs = docs.union(docs.where("doc_id = 0")).selectExpr("*", "'own' AS overlap")
    leaks = find_leaks(docs, benchmark, answer="solution")
    flags = collect_in_doc_order(
        flag_contaminated(docs, leaks), "contaminated", "item_id"
    )
    assert flags == [(True, 1)] * 2 + [(False, None)] * (2 + len(EDGE_CASE_TEXTS))
    assert collect_in_doc_order(drop_contaminated(docs, leaks), "overlap") == [
        "own"
    ] * (2 + len(EDGE_CASE_TEXTS))


def test_weighted_lcs_returns_maximum_weight():
    item = np.array([1, 2, 3, 4])
    weights = np.array([1.0, 1.0, 1.0, 5.0])
    assert weighted_lcs(item, weights, np.array([4, 1, 9, 2, 3])) == 5
    assert weighted_lcs(item, weights, np.array([2, 1, 3, 3, 9, 4])) == 7
    assert weighted_lcs(item, weights, np.array([9])) == 0


def test_distributed_svd_recovers_top_singular_subspace(spark):
    rng = np.random.default_rng(6)
    topics = np.arange(300).reshape(5, 60)
    terms = np.array(
        [rng.permutation(topics[row % 5])[:PASSAGE_WORDS] for row in range(500)],
        np.int32,
    )
    idf = rng.uniform(1, 3, 300).astype(np.float32)
    matrix = np.array([np.isin(np.arange(300), row) * idf for row in terms])
    expected = np.linalg.svd(matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).Vh[
        :5
    ]
    passages = spark.createDataFrame(
        [(row.tobytes(), 1.0) for row in terms], "terms binary, weight double"
    )
    actual = right_singular_vectors(passages, idf, rank=5, seed=0)
    assert np.linalg.svd(expected @ actual).S == pytest.approx(np.ones(5), abs=0.01)


def test_latent_space_captures_rare_passages_in_large_corpus(spark):
    rng = random.Random(4)
    rare_texts = [" ".join(generate_words(rng, 20)) for _ in range(30)]
    common_df = spark.range(100_000).selectExpr(
        "concat('page number ', id % 3) AS text"
    )
    corpus = common_df.union(make_documents_df(spark, rare_texts).select("text"))
    space = fit_latent_space(
        corpus, make_documents_df(spark, ["page number 0", "page number 1"])
    )
    projection_norms = np.linalg.norm(
        space.project(Passages.of(tokenize_normalized(pa.array(rare_texts))).terms),
        axis=1,
    )
    assert projection_norms == pytest.approx(np.ones(30), abs=0.05)


def test_pipeline_fits_latent_space_on_all_passages(spark, tmp_path, monkeypatch):
    passage_counts = []
    original_svd = latent_space.right_singular_vectors

    def svd_spy(passages, *args):
        passage_counts.append(passages.count())
        return original_svd(passages, *args)

    monkeypatch.setattr(latent_space, "right_singular_vectors", svd_spy)
    question = (
        "which winding river carries melted glacier water past seven ruined castles"
    )
    spark.sql(f"SELECT 1L AS item_id, '{question}' AS text").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    text_expr = f"IF(id = 0, '{question}', concat('page ', id)) AS text"
    docs = spark.range(25_000).selectExpr(
        "id AS doc_id", text_expr, "'en' AS lang", "'web' AS source", "0L AS n_chars"
    )
    assert drop_benchmark_leaks(spark, docs, str(tmp_path)).count() == 24_999
    assert passage_counts == [25_001]
