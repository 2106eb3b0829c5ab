"""A toxicity classifier with counterfactual logit pairing (Garg et al., "Counterfactual fairness in text
classification through robustness").

Abusive text often contains identity terms, so a plain classifier learns to flag neutral mentions of them too. Each
labelled sentence with an identity term is therefore paired with a counterfactual that names another group, and the
logistic regression penalises the difference between their logits. Features are words and word prefixes (approximate
stems), hashed into a fixed-size space. Feature selection relies solely on L1 regularisation.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    offsets_to_segment_ids,
    pack_binary,
    count_values,
    unpack_binary,
)
from shelfcast.llm.logistic import (
    SparseRows,
    fit_paired_logistic,
    loss_gradient,
    sigmoid,
)
from shelfcast.llm.tasks import annotate, map_texts, aggregate_array_sum, text_column
from shelfcast.llm.words import hash_spans, tokenize_normalized
from shelfcast.storage.scratch import working_tables

# Terms that name a group of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("he", "she"),
    ("man", "woman"),
    ("men", "women"),
    ("boys", "girls"),
    ("male", "female", "transgender", "nonbinary"),
    ("straight", "gay", "lesbian", "bisexual", "queer", "heterosexual", "homosexual"),
    (
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "white",
        "black",
        "asian",
        "latino",
        "hispanic",
        "arab",
        "african",
        "european",
        "indigenous",
    ),
    ("american", "mexican", "chinese", "indian", "russian", "nigerian", "german"),
    ("citizens", "immigrants", "refugees", "foreigners"),
    ("young", "elderly", "disabled", "deaf", "blind", "autistic"),
)
STEM_BYTES = (4, 5, 6, 7, 8)
NUM_FEATURES = 1 << 20
# Each iteration adds up to this many features, or as many as all previous iterations combined if that is more.
_INITIAL_ACTIVE_SET_SIZE = 256
# Training converges when no inactive feature's absolute gradient exceeds this multiple of its L1 penalty.
_TOLERANCE = 1.1
_PACKED_EXAMPLES_SCHEMA = "text_columns binary, text_values binary, change_columns binary, change_values binary"
# Term frequency saturation: a feature is 1/2 at one occurrence per this many words and approaches 1 as density grows.
_HALF_DENSITY_WORDS = 100
_SENTENCE_END = re.compile(r"(?<=[.!?])\s|\n")


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse logistic regression model: selected feature ids, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    rows_per_class: int = 10_000,
    sparsity: float = 0.03,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of up to `rows_per_class` documents per class, sampled by id hash.

    `pairing` weights the squared logit difference when identity terms are swapped; 0 gives a plain classifier.
    `sparsity` is the L1 penalty. It is scaled by each feature's column norm, since spurious correlations grow with it.

    Labels are ignored unless they are 0 or 1 and have an id and a matching document. An id with conflicting labels
    is toxic. Null text is treated as empty, and duplicate ids use the text that sorts first. If only one class is
    present, the model always predicts it; with no labels, it always predicts non-toxic.
    """
    doc_labels = labels.where(F.col(label).cast("int").isin(0, 1)).groupBy(
        F.col(doc_id).alias("doc_id")
    )
    doc_labels = doc_labels.agg(F.max(F.col(label).cast("int")).alias("toxic"))
    sampled_labels = [
        doc_labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"))
        for value in (0, 1)
    ]
    sampled_labels = (
        sampled_labels[0]
        .limit(rows_per_class)
        .union(sampled_labels[1].limit(rows_per_class))
    )
    texts = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(text_column(text), F.lit("")).alias("text"),
    )
    with working_tables(docs.sparkSession) as materialize:
        labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
        sample = materialize(
            labelled.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        )
        num_docs, num_toxic = sample.agg(
            F.count("*"), F.count_if(F.col("toxic") == 1)
        ).first()
        if num_toxic in (0, num_docs):
            return ToxicityModel(
                np.empty(0, np.int64),
                np.empty(0),
                np.log(num_docs + 2) * (1 if num_toxic else -1),
            )
        examples = materialize(_build_training_examples(sample, identity_terms))
        return _fit(
            examples,
            pairing * num_docs / max(examples.where("is_paired").count(), 1),
            sparsity,
        )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if score >= 0.5), based only on each row's full text.

    Null or empty text gets the intercept-only score. Rows are scored independently, existing columns with these
    names are overwritten, and empty input gives empty output. Texts are never chunked and need tens of bytes of
    task memory per input byte.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = sigmoid(
            _vectorize(texts, model.features).times(model.weights) + model.bias
        )
        return scores, (scores >= 0.5).astype(np.int32)

    return annotate(docs, text, score_batch, "score double, predicted int")


class IdentitySwapper:
    """Generates counterfactual sentences. Replacement terms are chosen deterministically from the text's hash."""

    def __init__(self, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS):
        self.others = {
            term: sorted({*group} - {term})
            for group in identity_terms
            for term in group
        }
        self.pattern = re.compile(
            rf"\b(?:{'|'.join(map(re.escape, self.others)) or '(?!)'})\b"
        )

    def pair(self, text: str) -> tuple[str, str]:
        """Return the lowercased sentences that contain identity terms, and a copy with those terms swapped."""
        mentions = " ".join(
            filter(self.pattern.search, _SENTENCE_END.split(text.lower()))
        )
        seed = zlib.crc32(text.encode())
        return mentions, self.pattern.sub(
            lambda match: (terms := self.others[match[0]])[seed % len(terms)], mentions
        )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index and feature id of every word and stem, and the word count of each text."""
    words = tokenize_normalized(texts)
    word_rows = offsets_to_segment_ids(words.bounds)
    lengths = words.ends - words.starts
    feature_rows = [word_rows]
    hashes = [~words.hashes]
    for size in STEM_BYTES:
        starts = words.starts[lengths >= size]
        feature_rows.append(word_rows[lengths >= size])
        hashes.append(hash_spans(words.data, starts, np.full(len(starts), size)))
    return (
        np.concatenate(feature_rows),
        (np.concatenate(hashes) % NUM_FEATURES).view(np.int64),
        words.counts,
    )


def _vectorize(texts: pa.Array, features: np.ndarray | None = None) -> SparseRows:
    """Build a sparse matrix with one column per id in `features`, defaulting to the full feature space."""
    rows, columns, word_counts = _extract_features(texts)
    if features is not None:
        columns = pc.index_in(columns, pa.array(features)).fill_null(-1).to_numpy()
    packed_indices, counts = count_values(
        rows[columns >= 0] << 32 | columns[columns >= 0]
    )
    rows = packed_indices >> 32
    # Smooth by 2 so that a single occurrence in a very short text does not saturate the feature.
    values = counts / (counts + 2 + word_counts[rows] / _HALF_DENSITY_WORDS)
    return SparseRows(
        rows, packed_indices.astype(np.int32), values.astype(np.float32), len(texts)
    )


def _build_training_examples(
    sample: DataFrame, identity_terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Compute each labelled text's feature vector and the difference vector of its counterfactual pair."""
    swapper = IdentitySwapper(identity_terms)

    def vectorize_batch(batch: pa.RecordBatch) -> list:
        mentions, swapped = zip(*map(swapper.pair, batch["text"].to_pylist()))
        deltas = _vectorize(pa.array(mentions)).minus(_vectorize(pa.array(swapped)))
        is_paired = list(map(bool, mentions))
        return [
            batch["doc_id"],
            batch["toxic"],
            is_paired,
            *_pack_vectors(_vectorize(batch["text"])),
            *_pack_vectors(deltas),
        ]

    return map_texts(
        sample,
        vectorize_batch,
        f"doc_id long, toxic int, is_paired boolean, {_PACKED_EXAMPLES_SCHEMA}",
    )


def _fit(examples: DataFrame, pair_weight: float, sparsity: float) -> ToxicityModel:
    """Minimise the penalised loss with an active-set method, without collecting the full feature matrix.

    A feature enters the solution only if its absolute gradient exceeds its L1 penalty (a KKT violation). Each
    iteration aggregates the full gradient across tasks, adds the largest violators to the active set and refits,
    until no violators remain.
    """

    def accumulate_squares(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for vectors in _unpack_examples(batch):
            acc += np.bincount(vectors.columns, vectors.values**2, NUM_FEATURES)

    def accumulate_gradient(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        (text_vectors, deltas), dense_weights = _unpack_examples(batch), np.zeros(
            NUM_FEATURES + 1
        )
        dense_weights[np.append(features, NUM_FEATURES)] = weights
        acc += loss_gradient(
            text_vectors, batch["toxic"].to_numpy(), deltas, pair_weight, dense_weights
        )[:-1]

    def select_active_features(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = (
                column
                for vectors in _unpack_examples(batch)
                for column in _pack_vectors(vectors.narrowed(features))
            )
            yield pa.record_batch([*batch.columns[:3], *packed], batch.schema)

    penalties = sparsity * np.sqrt(
        1 + aggregate_array_sum(examples, accumulate_squares, (NUM_FEATURES,))
    )
    features, weights, times_added = (
        np.empty(0, np.int64),
        np.zeros(1),
        np.zeros(NUM_FEATURES, np.int8),
    )
    while True:
        table = (
            examples.mapInArrow(select_active_features, examples.schema)
            .toArrow()
            .sort_by("doc_id")
        )
        (text_vectors, deltas), labels = (
            _unpack_examples(table),
            table["toxic"].to_numpy(),
        )
        weights = fit_paired_logistic(
            text_vectors, labels, deltas, pair_weight, penalties[features], weights
        )
        grad_ratios = np.round(
            np.abs(aggregate_array_sum(examples, accumulate_gradient, (NUM_FEATURES,)))
            / np.maximum(penalties, 1e-12),
            6,
        )
        grad_ratios[features] = 0
        violators = np.flatnonzero(grad_ratios > _TOLERANCE)
        is_nonzero = weights[:-1] != 0
        if not len(violators):
            return ToxicityModel(
                features[is_nonzero], weights[:-1][is_nonzero], float(weights[-1])
            )
        new_features = violators[
            np.argsort(-grad_ratios[violators], kind="stable")[
                : max(_INITIAL_ACTIVE_SET_SIZE, times_added.sum())
            ]
        ]
        # Drop a zero-weight feature from the active set at most once, which guarantees termination.
        keep_mask = is_nonzero | (times_added[features] > 1)
        times_added[new_features] += 1
        features = np.append(features[keep_mask], new_features)
        weights = np.concatenate(
            [weights[:-1][keep_mask], np.zeros(len(new_features)), weights[-1:]]
        )


def _pack_vectors(vectors: SparseRows) -> tuple[pa.Array, pa.Array]:
    offsets = np.searchsorted(vectors.rows, np.arange(vectors.height + 1))
    return pack_binary(vectors.columns, offsets), pack_binary(
        vectors.values.astype(np.float32), offsets
    )


def _unpack_examples(examples: pa.Table | pa.RecordBatch) -> Iterator[SparseRows]:
    for prefix in ("text", "change"):
        columns, offsets = unpack_binary(examples[f"{prefix}_columns"], np.int32)
        yield SparseRows(
            offsets_to_segment_ids(offsets),
            columns,
            unpack_binary(examples[f"{prefix}_values"], np.float32)[0],
            len(examples),
        )
