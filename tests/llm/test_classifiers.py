"""Tests for language identification and toxicity classification. All languages and abusive sentences are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.llm import language_id
from shelfcast.llm.language_id import fit_language_model, identify_languages
from shelfcast.llm.toxicity import IdentitySwapper, fit_toxicity_model, score_toxicity
from tests.llm.corpus import make_documents_df, collect_in_doc_order, generate_words


def test_identifies_multi_script_language_and_rejects_unknown_languages(spark):
    rng = random.Random(7)

    def generate_text(alphabet: str) -> str:
        return " ".join(generate_words(rng, rng.choice([5, 30, 200]), alphabet))

    scripts = [("twin", "aeiknrst"), ("twin", "аеикнрст"), ("plain", "aeoulmnp")]
    train_rows = [
        (lang, generate_text(alphabet)) for lang, alphabet in scripts * 60
    ] + [(None, "x"), ("none", None), ("none", "42")]
    train_df = spark.createDataFrame(
        train_rows + train_rows[:1] * 200, "lang string, text string"
    )
    model = fit_language_model(train_df, sample_docs=50)
    assert [profile.language for profile in model.profiles] == ["plain", "twin"]

    held_out_texts = [generate_text(alphabet) for _, alphabet in scripts * 20]
    unknown_texts = [
        generate_text("αβγδεζηθ"),
        generate_text("qwxzjvyfghaek"),
        None,
        "",
        "12 + ½ … 😀",
    ]
    predictions = collect_in_doc_order(
        identify_languages(
            make_documents_df(spark, held_out_texts + unknown_texts), model
        ),
        "lang_pred",
        "rejected",
        "score",
    )
    assert [row[:2] for row in predictions[:60]] == [
        (lang, False) for lang, _ in scripts * 20
    ]
    assert all(rejected and lang != "und" for lang, rejected, _ in predictions[60:62])
    assert predictions[62:] == [("und", True, 0)] * 3


def test_centroids_average_all_distinct_texts_regardless_of_sample_size(spark):
    rng = random.Random(9)
    texts = [
        " ".join(generate_words(rng, 30, alphabet))
        for alphabet in ["abcd", "efgh", "ijkl"] * 20
    ]
    train_df = spark.createDataFrame(
        [("plain", text) for text in texts + texts[:2] * 40], "lang string, text string"
    )
    model = fit_language_model(train_df.coalesce(3), centroids=1, sample_docs=10)
    vectors = language_id._SparseVectors.of(pa.array(texts), model.idf)
    vector_sum = np.bincount(
        vectors.features, vectors.weights, language_id.NUM_FEATURES
    )
    np.testing.assert_allclose(
        model.profiles[0].centroids,
        [vector_sum / np.linalg.norm(vector_sum)],
        atol=1e-6,
    )


def test_baseline_cosines_use_all_texts_and_count_near_duplicates_once(spark):
    rng = random.Random(8)
    distinct_docs = [
        generate_words(rng, length) for length in [110] * 40 + [3, 28, 900]
    ]
    template = generate_words(rng, 109)
    near_duplicates = [[*template, word] for word in generate_words(rng, 200)]
    train_rows = [
        ("plain", " ".join(words))
        for words in distinct_docs + near_duplicates + near_duplicates[:1] * 50
    ]
    model = fit_language_model(
        spark.createDataFrame(train_rows, "lang string, text string").coalesce(2),
        sample_docs=30,
    )
    [profile] = model.profiles
    cosine_by_length_bucket = dict(
        zip(np.log2(profile.letters[1:]).astype(int), profile.usual_cosines[1:])
    )
    scores = collect_in_doc_order(
        identify_languages(
            make_documents_df(
                spark, map(" ".join, distinct_docs[:40] + near_duplicates[:1])
            ),
            model,
        ),
        "score",
    )
    assert cosine_by_length_bucket[9] == pytest.approx(np.median(scores), abs=1e-4)
    assert set(cosine_by_length_bucket) == {
        int(np.log2(len("".join(words)))) for words in distinct_docs
    }


def test_language_ties_break_by_name_and_empty_model_rejects_all(spark):
    train_df = spark.createDataFrame(
        [("b", "word"), ("a", "word")], "lang string, text string"
    )
    for df, expected in [(train_df, ("a", False)), (train_df.limit(0), ("und", True))]:
        predictions_df = identify_languages(
            make_documents_df(spark, ["Word"]), fit_language_model(df)
        )
        assert collect_in_doc_order(predictions_df, "lang_pred", "rejected") == [
            expected
        ]


def test_language_scores_match_reference_tf_idf_centroid_similarity(spark):
    def count_ngrams(text: str) -> Counter:
        padded = f" {text} "
        spans = (
            (offset + start, offset + end)
            for offset in range(len(text))
            for start, end in ((1, 2), (0, 2), (0, 3))
        )
        return Counter(
            padded[start:end]
            for start, end in spans
            if padded[start + (end - start > 1)] != " "
        )

    def l2_normalize(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)

    rng = random.Random(3)
    texts = [
        " ".join(generate_words(rng, 40, alphabet))
        for alphabet in ["abcd"] * 10 + ["cdef"] * 10 + ["bcde"] * 5
    ]
    ngram_counts = list(map(count_ngrams, texts))
    doc_freq = Counter(ngram for text in texts[:20] for ngram in count_ngrams(text))
    idf = {
        ngram: 1 + np.log(21 / (1 + doc_freq[ngram]))
        for counts in ngram_counts
        for ngram in counts
    }
    vectors = l2_normalize(
        np.array(
            [
                [tf[ngram] and (1 + np.log(tf[ngram])) * idf[ngram] for ngram in idf]
                for tf in ngram_counts
            ]
        )
    )
    cosines = vectors @ l2_normalize(vectors[:20].reshape(2, 10, -1).sum(axis=1)).T

    train_df = spark.createDataFrame(
        list(zip("x" * 10 + "y" * 10, texts)), "lang string, text string"
    )
    predictions_df = identify_languages(
        make_documents_df(spark, texts), fit_language_model(train_df, centroids=1)
    )
    expected = [
        ("xy"[row.argmax()], pytest.approx(row.max(), abs=0.01)) for row in cosines
    ]
    assert collect_in_doc_order(predictions_df, "lang_pred", "score") == expected


def test_identifies_300_languages_across_multiple_centroid_batches(spark, monkeypatch):
    monkeypatch.setattr(language_id, "CENTROIDS_AT_ONCE", 250)
    rng = random.Random(1)
    scripts = [
        [chr(0x4E00 + 4 * n + offset) for offset in range(4)] for n in range(300)
    ]
    texts = [" ".join(generate_words(rng, 20, alphabet)) for alphabet in scripts * 3]
    train_df = spark.createDataFrame(
        [(str(n % 300), texts[n]) for n in range(600)], "lang string, text string"
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [*texts[600:], None]),
        fit_language_model(train_df.coalesce(4)),
    )
    assert collect_in_doc_order(predictions_df, "lang_pred", "rejected") == [
        *((str(n), False) for n in range(300)),
        ("und", True),
    ]


def test_toxicity_scores_match_reference_fit_with_all_features_and_pairing_loss(spark):
    def extract_features(text: str) -> dict:
        words = re.findall("[a-z]+", text)
        counts = Counter(
            [
                *words,
                *(
                    (word[:size],)
                    for word in words
                    for size in range(4, min(len(word), 8) + 1)
                ),
            ]
        )
        return {
            feature: count / (count + 2 + len(words) / 100)
            for feature, count in counts.items()
        }

    rng = random.Random(2)
    swapper = IdentitySwapper([("men", "women")])
    filler_words = generate_words(rng, 25)
    labels = np.array([rng.random() < 0.4 for _ in range(150)])
    words_by_label = [
        ["men", "women", "women", "kind", "rude"],
        ["men", "men", "rude", "rudely", "kind"],
    ]
    texts = [
        " ".join(
            rng.choices(filler_words, k=6)
            + rng.choices(words_by_label[int(label)], k=3)
        )
        for label in labels
    ]
    pairs = [pair for pair in map(swapper.pair, texts) if pair[0]]
    vocabulary = list(
        {feature: None for text in texts for feature in extract_features(text)}
    )
    design_matrix, mention_features, swapped_features = (
        np.array(
            [
                [*(doc_features.get(term, 0) for term in vocabulary), 1]
                for doc_features in map(extract_features, corpus)
            ]
        )
        for corpus in (texts, *zip(*pairs))
    )
    pair_diffs = mention_features - swapped_features
    pair_weight = 0.1 * len(texts) / len(pairs)
    l1_penalties = np.append(
        0.1
        * np.sqrt(1 + (design_matrix**2).sum(axis=0) + (pair_diffs**2).sum(axis=0))[
            :-1
        ],
        0,
    )
    pair_hessian = 2 * pair_weight * pair_diffs.T @ pair_diffs
    weights = np.zeros(len(l1_penalties))
    step_size = 1 / np.linalg.norm(
        design_matrix.T @ design_matrix / 4 + pair_hessian, 2
    )
    for _ in range(30_000):
        weights -= step_size * (
            design_matrix.T @ (1 / (1 + np.exp(-design_matrix @ weights)) - labels)
            + pair_hessian @ weights
        )
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_size * l1_penalties, 0
        )

    docs_df = make_documents_df(spark, texts)
    labels_df = spark.createDataFrame(enumerate(labels.tolist()), ["doc_id", "toxic"])
    model = fit_toxicity_model(
        docs_df, labels_df, pairing=0.1, sparsity=0.1, identity_terms=[("men", "women")]
    )
    assert collect_in_doc_order(
        score_toxicity(docs_df, model), "score"
    ) == pytest.approx(1 / (1 + np.exp(-design_matrix @ weights)), abs=0.03)


def test_toxicity_model_learns_thousands_of_distinct_insults(spark):
    insults = sorted(
        {
            word[:3]
            for word in generate_words(random.Random(5), 9000, "abcdefghijklmnopqrst")
        }
    )[:3000]
    docs_df = make_documents_df(
        spark, [f"{word} {word} you" for word in [*insults, *["zzz"] * 3000]]
    )
    model = fit_toxicity_model(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 3000) AS toxic")
    )
    assert (
        collect_in_doc_order(score_toxicity(docs_df, model), "predicted")
        == [1] * 3000 + [0] * 3000
    )


def test_pairing_prevents_false_positives_on_neutral_mentions_and_still_detects_abuse(
    spark,
):
    rng = random.Random(9)
    filler_words = generate_words(rng, 60)

    def make_sentence(*words: str) -> str:
        return " ".join([*rng.sample(filler_words, 8), *words]) + "."

    # The labels are biased: one identity group appears only in toxic sentences, and the others only in non-toxic ones.
    insults = [f"{stem}head" for stem in generate_words(rng, 25, "rstuvwxyz")]
    toxic_texts = [make_sentence("muslim", insult) for insult in insults * 8]
    non_toxic_texts = [
        make_sentence(rng.choice(["christian", "atheist", "hindu", "", ""]))
        for _ in range(600)
    ]
    docs_df = make_documents_df(spark, toxic_texts + non_toxic_texts)
    labels_df = docs_df.selectExpr(
        "doc_id", f"int(doc_id < {len(toxic_texts)}) AS toxic"
    )
    neutral_texts = [make_sentence("muslim") for _ in range(50)]
    swapped_texts = [text.replace("muslim", "christian") for text in neutral_texts]
    eval_df = make_documents_df(
        spark,
        neutral_texts
        + swapped_texts
        + [make_sentence("christian", insult) for insult in insults * 2],
    )

    def scores(**options) -> np.ndarray:
        model = fit_toxicity_model(docs_df, labels_df, **options)
        return np.reshape(
            collect_in_doc_order(score_toxicity(eval_df, model), "score"), (3, 50)
        )

    baseline_scores = scores(pairing=0)
    paired_scores = scores()
    assert (baseline_scores[0] >= 0.5).mean() > 0.9
    assert (paired_scores[0] < 0.5).all() and np.abs(
        paired_scores[0] - paired_scores[1]
    ).max() < 0.01
    assert (paired_scores[2] >= 0.5).all()


def test_pairs_only_sentences_containing_identity_terms():
    swapper = IdentitySwapper([("men", "women")])
    assert swapper.pair("A menu. Men and women ate!\nThe end.") == (
        "men and women ate!",
        "women and men ate!",
    )


@pytest.mark.parametrize(
    "labels, predicted",
    [
        ([], [0, 0, 0]),
        ([(0, 1), (1, None), (None, 0), (9, 0), (2, 7)], [1, 1, 1]),
        ([(0, 1), (0, 0), (0, 0), (1, 0), (2, 0)], [1, 0, 0]),
    ],
)
def test_handles_missing_unmatched_and_conflicting_labels(spark, labels, predicted):
    docs_df = make_documents_df(spark, ["grr grr", "hello there", None])
    model = fit_toxicity_model(
        docs_df.union(docs_df), spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert (
        collect_in_doc_order(score_toxicity(docs_df, model), "predicted") == predicted
    )
