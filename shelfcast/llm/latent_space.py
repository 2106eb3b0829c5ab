"""Latent semantic analysis of passages: TF-IDF over hashed words, reduced by a distributed randomised SVD.

The SVD follows Halko, Martinsson and Tropp, "Finding structure with randomness". The passage matrix A stays in
Spark. Each pass sums A'(AQ) over its partitions, and only terms-by-rank matrices leave the executors. The paper's
Nystrom variant recovers the singular vectors from the last pass, so a single scan of the corpus is enough.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import pack_binary, concat_ranges, unpack_binary
from shelfcast.llm.tasks import map_texts, aggregate_array_sum, slice_text_batch
from shelfcast.llm.words import TokenizedTexts, tokenize_normalized

PASSAGE_WORDS = 48
STRIDE_WORDS = 32
TERM_BITS = 15
# Zero-weight term ID just past the vocabulary. It pads short passages and replaces duplicate terms within a passage.
PADDING_TERM = 1 << TERM_BITS
_OVERSAMPLING = 8
_ROW_BATCH_SIZE = 512
_SUM_BATCH_SIZE = 2048
# Each task returns a full terms-by-rank matrix per pass, so its input should be much larger than that matrix.
_PASSAGES_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Passages:
    """Overlapping passages of a batch of texts, each with its source text index, word offset and distinct terms."""

    owners: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray

    @classmethod
    def of(cls, words: TokenizedTexts) -> Passages:
        max_offsets = np.maximum(words.counts - PASSAGE_WORDS, 0)
        passage_counts = np.where(
            words.counts > 0, -(-max_offsets // STRIDE_WORDS) + 1, 0
        )
        text_indices = np.arange(len(passage_counts)).repeat(passage_counts)
        offsets = np.minimum(
            STRIDE_WORDS * concat_ranges(0, passage_counts), max_offsets[text_indices]
        )
        padded = np.pad(hashes_to_term_ids(words.hashes), (0, PASSAGE_WORDS))
        terms = np.lib.stride_tricks.sliding_window_view(padded, PASSAGE_WORDS)[
            words.bounds[text_indices] + offsets
        ]
        terms[np.arange(PASSAGE_WORDS) >= words.counts[text_indices, None]] = (
            PADDING_TERM
        )
        terms.sort()
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = PADDING_TERM
        return cls(text_indices, offsets, terms)

    def holding(self, text_indices: np.ndarray, places: np.ndarray) -> np.ndarray:
        """For each text and word position, return the index of a passage containing that word and the next few."""
        start, end = np.searchsorted(self.owners, [text_indices, text_indices + 1])
        return np.minimum(start + places // STRIDE_WORDS, end - 1)


@dataclass(frozen=True)
class LatentSpace:
    """Each term's IDF, computed over passages, and its IDF-weighted embedding."""

    idf: np.ndarray
    term_vectors: np.ndarray

    def lengths(self, terms: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage's TF-IDF vector."""
        return np.sqrt((self.idf**2).take(terms).sum(axis=1))

    def project(self, terms: np.ndarray) -> np.ndarray:
        """Project each passage's unit TF-IDF vector. Components outside the space are lost, which reduces the norm."""
        embeddings = np.zeros((len(terms), self.term_vectors.shape[1]), np.float32)
        for start in range(0, len(terms), _ROW_BATCH_SIZE):
            rows = slice(start, start + _ROW_BATCH_SIZE)
            for column in terms[rows].T:
                embeddings[rows] += self.term_vectors.take(column, axis=0)
        return embeddings / self.lengths(terms)[:, None]


def hashes_to_term_ids(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - TERM_BITS)).astype(np.int32)


def fit_latent_space(
    corpus: DataFrame, targets: DataFrame, rank: int = 96, seed: int = 0
) -> LatentSpace:
    """Fit a latent space for searching `corpus` for `targets`. Both must have a `text` column.

    The IDF and the SVD use all passages from both inputs. For the SVD, passages are weighted so that the two inputs
    contribute equally regardless of size.
    """
    inputs = corpus.select("text"), targets.select("text")
    counts_by_input = [
        aggregate_array_sum(
            df, _accumulate_passage_frequencies, (PADDING_TERM + 1,), np.int64
        )
        for df in inputs
    ]
    counts = sum(counts_by_input)
    idf = np.append(
        np.log((2 + counts[PADDING_TERM]) / (1 + counts[:PADDING_TERM])), 0
    ).astype(np.float32)
    weights = [
        1 / max(int(input_counts[PADDING_TERM]), 1) for input_counts in counts_by_input
    ]
    corpus_passages, target_passages = (
        _split_into_passages(df).withColumn("weight", F.lit(weight))
        for df, weight in zip(inputs, weights)
    )
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_partitions = parallelism * max(
        math.ceil(counts[PADDING_TERM] / (parallelism * _PASSAGES_PER_TASK)), 1
    )
    passages = corpus_passages.coalesce(num_partitions).union(
        target_passages.coalesce(num_partitions)
    )
    return LatentSpace(
        idf, idf[:, None] * right_singular_vectors(passages, idf, rank, seed)
    )


def right_singular_vectors(
    passages: DataFrame, idf: np.ndarray, rank: int, seed: int, passes: int = 1
) -> np.ndarray:
    """Compute the top `rank` right singular vectors of the (`terms`, `weight`) rows by randomised SVD."""

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        space = LatentSpace(idf, idf[:, None] * basis)

        def accumulate_batch(total: np.ndarray, batch: pa.RecordBatch) -> None:
            all_terms = unpack_binary(batch["terms"], np.int32)[0].reshape(
                -1, PASSAGE_WORDS
            )
            scales = (batch["weight"].to_numpy() / space.lengths(all_terms)).astype(
                np.float32
            )
            for start in range(0, len(all_terms), _SUM_BATCH_SIZE):
                rows = slice(start, start + _SUM_BATCH_SIZE)
                _accumulate_by_term(
                    total,
                    all_terms[rows],
                    space.project(all_terms[rows]) * scales[rows, None],
                )

        return idf[:, None] * aggregate_array_sum(
            passages, accumulate_batch, basis.shape, np.float32
        )

    basis = np.random.default_rng(seed).standard_normal(
        (len(idf), rank + _OVERSAMPLING), np.float32
    )
    for _ in range(passes - 1):
        basis = np.linalg.qr(multiply_by_gram(basis)).Q
    product = multiply_by_gram(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    # With fewer distinct passages than dimensions, the smallest eigenvalues are just rounding error.
    is_significant = eigenvalues > max(eigenvalues[-1], 0) * 1e-6
    q, r = np.linalg.qr(product)
    rotation = np.linalg.svd(
        r
        @ eigenvectors
        * is_significant
        / np.sqrt(np.where(is_significant, eigenvalues, 1))
    ).U
    return q @ rotation[:, :rank].copy()


def _accumulate_by_term(
    total: np.ndarray, terms: np.ndarray, points: np.ndarray
) -> None:
    """Add each passage's embedding to its terms' rows in `total`, batching terms with the same passage frequency."""
    postings = (
        np.argsort(
            terms.ravel().astype(np.min_scalar_type(PADDING_TERM)), kind="stable"
        )
        // PASSAGE_WORDS
    )
    counts = np.bincount(terms.ravel())[:PADDING_TERM]
    starts = counts.cumsum() - counts
    present_terms = np.flatnonzero(counts)
    present_terms = present_terms[np.argsort(counts[present_terms])]
    frequencies, group_starts = np.unique(counts[present_terms], return_index=True)
    for frequency, term_ids in zip(
        frequencies, np.split(present_terms, group_starts[1:])
    ):
        total[term_ids] += points.take(
            postings[starts[term_ids] + np.arange(frequency)[:, None]], axis=0
        ).sum(axis=0)


def _accumulate_passage_frequencies(total: np.ndarray, rows: pa.RecordBatch) -> None:
    """Add each term's passage frequency to `total`. The `PADDING_TERM` slot stores the overall passage count."""
    for chunk in slice_text_batch(rows["text"]):
        terms = Passages.of(tokenize_normalized(rows["text"][chunk])).terms
        total[:PADDING_TERM] += np.bincount(terms.ravel(), minlength=PADDING_TERM)[
            :PADDING_TERM
        ]
        total[PADDING_TERM] += len(terms)


def _split_into_passages(texts: DataFrame) -> DataFrame:
    def extract_passages(rows: pa.RecordBatch) -> list[pa.Array]:
        terms = Passages.of(tokenize_normalized(rows["text"])).terms
        return [pack_binary(terms.ravel(), np.arange(len(terms) + 1) * PASSAGE_WORDS)]

    return map_texts(texts.select("text"), extract_passages, "terms binary")
