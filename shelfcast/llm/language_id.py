"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of its letter 1-, 2- and 3-grams. Each language has several
centroids, fitted with spherical k-means, to model its different styles and scripts. A text is assigned the language of
the centroid with the highest cosine similarity, and is rejected if it scores far below training texts of its length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    pack_binary,
    slice_by_weight,
    sum_segments,
    count_values,
    unpack_binary,
)
from shelfcast.llm.near_duplicates import build_shingle_sets
from shelfcast.llm.tasks import (
    annotate,
    map_texts,
    bloom_prefilter,
    aggregate_array_sum,
    text_column,
    slice_text_batch,
    temp_column_name,
    with_struct_fields,
)
from shelfcast.llm.words import normalize_texts
from shelfcast.storage.scratch import materialize_lookup, working_tables

UNDETERMINED = "und"
FEATURE_BITS = 15
NUM_FEATURES = 1 << FEATURE_BITS
# Limits the centroids (128 kB each) sent to executors at once. Larger models need extra passes over the texts.
CENTROIDS_AT_ONCE = 1024
# Number of MinHash keys over five-word shingles. Texts that share any key are treated as near-duplicates.
_COPY_KEYS = 4
_K_MEANS_ITERATIONS = 10
# Additional k-means iterations on the full dataset, each of which costs one pass.
_FULL_DATA_ITERATIONS = 2
# Weights are summed as fixed-point integers at this scale, so the sums do not depend on partitioning.
_WEIGHT_SCALE = 1 << 24
# A cluster below this fraction of an even split is more likely mislabelled rows than a variety of the language.
_MIN_CLUSTER_FRACTION = 0.25
_SAMPLING_HASH_RANGE = 1 << 53
# Per-language counts are approximate, so oversample slightly before truncating to the sample size.
_OVERSAMPLING_FACTOR = 1.2
_LETTER_PATTERN = r"\p{L}"
_PREDICTION_COLUMNS = ("lang_pred", "score", "rejected")


@dataclass(frozen=True)
class LanguageProfile:
    """A language's centroids and the median cosine similarity of its training texts per length bucket."""

    language: str
    centroids: np.ndarray
    letters: list[float]
    usual_cosines: list[float]


@dataclass(frozen=True)
class LanguageModel:
    idf: np.ndarray
    profiles: list[LanguageProfile]


def has_letter(text: str) -> Column:
    """Check whether the text contains a letter, which is required to identify its language."""
    return F.col(text).rlike(_LETTER_PATTERN)


def fit_language_model(
    docs: DataFrame,
    centroids: int = 4,
    sample_docs: int = 1000,
    text: str = "text",
    lang: str = "lang",
) -> LanguageModel:
    """Fit a model on the labelled rows that contain a letter. If there are none, the model has no languages.

    Document frequencies are computed over all such rows. Each language's centroids are initialised from a hash-based
    sample of at most `sample_docs` texts, then refined with distributed k-means over all its distinct texts.
    Median cosine similarities are then computed over all its texts, counting each group of exact or near-duplicates
    once. Any number of languages is supported; the model uses 128 kB per centroid.
    """
    known = docs.select(F.col(lang).alias("lang"), text_column(text).alias("text"))
    known = known.where(F.col("lang").isNotNull() & has_letter("text"))
    known = known.withColumn(
        "draw",
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE,
    )
    lang_counts = known.groupBy("lang").agg(F.approx_count_distinct("draw")).collect()
    if not lang_counts:
        return LanguageModel(np.ones(NUM_FEATURES, np.float32), [])
    idf = _compute_idf(known.select("text"))

    def vectorize(batch: pa.RecordBatch) -> tuple:
        vectors = _SparseVectors.of(batch["text"], idf)
        packed = pack_binary(vectors.features, vectors.bounds), pack_binary(
            vectors.weights, vectors.bounds
        )
        return batch["lang"], batch["draw"], vectors.letters, *packed

    def fit_initial_centroids(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("draw")[:sample_docs]
        features, offsets = unpack_binary(rows["features"], np.uint32)
        vectors = _SparseVectors(
            features,
            unpack_binary(rows["weights"], np.float32)[0],
            offsets,
            rows["letters"].to_numpy(),
        )
        return pa.table(
            {
                "lang": rows["lang"][:1],
                "means": [_spherical_k_means(vectors, centroids).tobytes()],
            }
        )

    lang_count = F.create_map(*(F.lit(value) for row in lang_counts for value in row))[
        F.col("lang")
    ]
    sample = known.where(
        F.col("draw") * lang_count < _OVERSAMPLING_FACTOR * sample_docs
    ).distinct()
    initial_centroids = (
        map_texts(
            sample,
            vectorize,
            "lang string, draw double, letters long, features binary, weights binary",
        )
        .groupBy("lang")
        .applyInArrow(fit_initial_centroids, "lang string, means binary")
    )
    means = {
        name: np.frombuffer(values, np.float32).reshape(-1, NUM_FEATURES)
        for name, values in initial_centroids.collect()
    }
    baselines, languages = {}, sorted(means)
    with working_tables(docs.sparkSession) as store:
        weighted_texts = _add_dedup_weights(known.select("lang", "text"), store)
        for block in _split_language_blocks([means[name] for name in languages]):
            for _ in range(_FULL_DATA_ITERATIONS):
                means |= _update_centroids(
                    weighted_texts,
                    idf,
                    {name: means[name] for name in languages[block]},
                )
            baselines |= _median_cosines_by_length(
                known.select("lang", "text"),
                idf,
                {name: means[name] for name in languages[block]},
            )
    return LanguageModel(
        idf,
        [LanguageProfile(name, means[name], *baselines[name]) for name in languages],
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5, text: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` (cosine similarity, 0 to 1) and `rejected` columns, based on each row's full text.

    A text is rejected, but keeps its prediction, if its score is at most `1 - tolerance` times the median for that
    language and length. If a text is null or has no letters, or the model has no languages, the text is labelled
    "und", scores 0 and is rejected. Ties are broken by language name in ascending order.
    Rows are scored independently, existing columns with these names are replaced, and empty input gives empty output.
    Texts are never split and use tens of bytes of task memory per input byte.
    """
    first_block, *remaining_blocks = list(
        _split_language_blocks([profile.centroids for profile in model.profiles])
    ) or [slice(0)]
    predictions = _predict_nearest_language(
        docs, LanguageModel(model.idf, model.profiles[first_block]), tolerance, text
    )
    prediction_struct = F.struct(*_PREDICTION_COLUMNS)
    previous_col = temp_column_name()
    for block in remaining_blocks:
        materialized = materialize_lookup(
            predictions.withColumn(previous_col, prediction_struct)
        )
        candidates = _predict_nearest_language(
            materialized,
            LanguageModel(model.idf, model.profiles[block]),
            tolerance,
            text,
        )
        best = F.when(
            F.col("score") > F.col(previous_col)["score"], prediction_struct
        ).otherwise(F.col(previous_col))
        predictions = with_struct_fields(candidates, best, _PREDICTION_COLUMNS).drop(
            previous_col
        )
    return predictions


def _split_language_blocks(centroids: Sequence[np.ndarray]) -> Iterator[slice]:
    """Split the languages into blocks whose centroids fit in task memory."""
    return slice_by_weight(np.array(list(map(len, centroids))), CENTROIDS_AT_ONCE)


def _predict_nearest_language(
    docs: DataFrame, model: LanguageModel, tolerance: float, text: str
) -> DataFrame:
    labels = np.array(
        [profile.language for profile in model.profiles] + [UNDETERMINED], object
    )

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        vectors = _SparseVectors.of(texts, model.idf)
        cosines, baselines = np.zeros((2, len(labels), len(texts)))
        for i, profile in enumerate(model.profiles):
            cosines[i] = vectors.cosines(profile.centroids).max(axis=0)
            # For short texts, cosine similarity grows with the square root of the length.
            baselines[i] = np.interp(
                np.sqrt(vectors.letters),
                np.sqrt(profile.letters),
                profile.usual_cosines,
            )
        contains_letter = (
            pc.match_substring_regex(texts, _LETTER_PATTERN)
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        best = np.where(
            contains_letter, cosines.argmax(axis=0), len(labels) - 1
        ), np.arange(len(texts))
        return (
            labels[best[0]],
            cosines[best].clip(0, 1),
            cosines[best] <= (1 - tolerance) * baselines[best],
        )

    return annotate(
        docs, text, predict_batch, "lang_pred string, score double, rejected boolean"
    )


@dataclass(frozen=True)
class _SparseVectors:
    """Sparse L2-normalised TF-IDF vectors and letter counts, one per text."""

    features: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray
    letters: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
        features, counts, offsets = _count_ngrams(texts)
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[features]
        weights /= np.sqrt(sum_segments(weights**2, offsets)).repeat(np.diff(offsets))
        return cls(features, weights, offsets, sum_segments(counts, offsets) // 3)

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per centroid and one column per text."""
        features = self.features.astype(np.intp)
        return np.array(
            [
                sum_segments(centroid.take(features) * self.weights, self.bounds)
                for centroid in centroids
            ]
        )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-grams, their counts and per-text offsets.

    Each letter yields a unigram, a bigram with the previous character and a trigram with both neighbours.
    """
    normalized = normalize_texts(texts)
    code_points = np.frombuffer(
        f" {' '.join(normalized.to_pylist())} ".encode("utf-32-le"), np.uint32
    )
    code_points = code_points * ((code_points > 0x7F) | (code_points - ord("a") < 26))
    is_letter = code_points[1:-1] != 0
    doc_idx = offsets_to_segment_ids(
        lengths_to_offsets(pc.utf8_length(normalized).to_numpy() + 1)
    )[:-1][is_letter].astype(np.uint32)
    ngram_keys, hash_state = [], np.uint32(0)
    for chars in (code_points[1:-1], code_points[:-2], code_points[2:]):
        hash_state = ((hash_state ^ hash_state >> 15) + chars[is_letter]) * np.uint32(
            0x9E3779B1
        )
        ngram_keys.append(doc_idx << FEATURE_BITS | hash_state >> (32 - FEATURE_BITS))
    keys, counts = count_values(np.concatenate(ngram_keys))
    return (
        keys % NUM_FEATURES,
        counts,
        np.searchsorted(keys >> FEATURE_BITS, np.arange(len(texts) + 1)),
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        acc[-1] += len(batch)
        for chunk in slice_text_batch(batch["text"]):
            acc[:-1] += np.bincount(
                _count_ngrams(batch["text"][chunk])[0], minlength=NUM_FEATURES
            )

    doc_counts = aggregate_array_sum(texts, accumulate, (NUM_FEATURES + 1,), np.int64)
    return (1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))).astype(np.float32)


def _spherical_k_means(vectors: _SparseVectors, clusters: int) -> np.ndarray:
    """Run spherical k-means, initialised from the first vectors. Hash ordering makes those a random sample."""
    n_docs = len(vectors.letters)
    doc_idx = offsets_to_segment_ids(vectors.bounds)

    def compute_centroids(
        assignments: np.ndarray, cluster_ids: np.ndarray
    ) -> np.ndarray:
        flat_indices = assignments[doc_idx] * NUM_FEATURES + vectors.features
        sums = np.bincount(
            flat_indices, vectors.weights, (clusters + 1) * NUM_FEATURES
        ).reshape(-1, NUM_FEATURES)[cluster_ids]
        return (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)

    centroids = compute_centroids(
        np.arange(n_docs).clip(max=clusters), np.arange(min(n_docs, clusters))
    )
    for _ in range(_K_MEANS_ITERATIONS):
        assignments = vectors.cosines(centroids).argmax(axis=0)
        centroids = compute_centroids(
            assignments,
            np.flatnonzero(
                np.bincount(assignments) >= _MIN_CLUSTER_FRACTION * n_docs / clusters
            ),
        )
    return centroids


def _add_dedup_weights(
    known: DataFrame, store: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return rows whose `times` weights sum to 1 per distinct (lang, text). Only likely duplicates are shuffled."""
    keyed = known.withColumn("key", F.xxhash64("lang", "text"))
    duplicate_keys = store(keyed.groupBy("key").count().where("count > 1"))
    duplicates = (
        bloom_prefilter(keyed, duplicate_keys, "key")
        .groupBy("lang", "text")
        .count()
        .where("count > 1")
    )
    return known.withColumn("times", F.lit(1)).union(
        store(duplicates.selectExpr("lang", "text", "1 - count AS times"))
    )


def _update_centroids(
    counted: DataFrame, idf: np.ndarray, centroids: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Run one k-means iteration: assign every text to its language's nearest centroid, then recompute centroids."""
    offsets = lengths_to_offsets(np.array(list(map(len, centroids.values()))))
    lang_slices = dict(zip(centroids, map(slice, offsets[:-1], offsets[1:])))

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for name in batch["lang"].unique().to_pylist():
            rows = batch.filter(pc.equal(batch["lang"], name))
            sums = acc[lang_slices[name]].reshape(-1)
            for chunk in slice_text_batch(rows["text"]):
                vectors = _SparseVectors.of(rows["text"][chunk], idf)
                assignments = vectors.cosines(centroids[name]).argmax(axis=0)
                nnz = np.diff(vectors.bounds)
                scaled_weights = np.rint(vectors.weights * _WEIGHT_SCALE).astype(
                    np.int64
                )
                dedup_weights = rows["times"][chunk].to_numpy().repeat(nnz)
                np.add.at(
                    sums,
                    (assignments * NUM_FEATURES).repeat(nnz) + vectors.features,
                    scaled_weights * dedup_weights,
                )

    totals = aggregate_array_sum(
        counted.where(F.col("lang").isin(*centroids)),
        accumulate,
        (offsets[-1], NUM_FEATURES),
        np.int64,
    )
    sums_by_lang = {
        name: totals[lang_slice][totals[lang_slice].any(axis=1)]
        for name, lang_slice in lang_slices.items()
    }
    return {
        name: (sums / np.linalg.norm(sums, axis=1, keepdims=True)).astype(np.float32)
        for name, sums in sums_by_lang.items()
    }


def _median_cosines_by_length(
    known: DataFrame, idf: np.ndarray, centroids: dict[str, np.ndarray]
) -> dict[str, tuple[list[float], list[float]]]:
    """Return each language's median length and cosine similarity per log2 length bucket, starting at (0, 0)."""

    def compute_text_stats(batch: pa.RecordBatch) -> tuple:
        letter_counts = np.zeros(len(batch), np.int64)
        cosines = np.zeros(len(batch))
        for name in batch["lang"].unique():
            mask = pc.equal(batch["lang"], name).to_numpy(zero_copy_only=False)
            vectors = _SparseVectors.of(batch["text"].filter(mask), idf)
            letter_counts[mask], cosines[mask] = vectors.letters, vectors.cosines(
                centroids[name.as_py()]
            ).max(axis=0)
        (shingles, offsets), minhash_keys = build_shingle_sets(batch["text"], 5), []
        for _ in range(_COPY_KEYS):
            shingles = mix64(shingles)
            minhash_keys.append(
                np.minimum.reduceat(shingles, offsets[:-1]).view(np.int64)
            )
        return (
            batch["doc_id"],
            batch["lang"],
            letter_counts,
            cosines,
            list(np.transpose(minhash_keys)),
        )

    known = known.where(F.col("lang").isin(*centroids)).withColumn(
        "doc_id", F.xxhash64("lang", "text")
    )
    medians = (
        map_texts(
            known,
            compute_text_stats,
            "doc_id long, lang string, letters long, cosine double, keys array<long>",
        )
        .withColumn("key", F.explode("keys"))
        .groupBy("lang", "key")
        .agg(
            *(
                F.min_by(name, "doc_id").alias(name)
                for name in ("doc_id", "letters", "cosine")
            )
        )
        # Deduplicate: keep only texts that have the lowest doc_id for all of their MinHash keys.
        .groupBy("lang", "doc_id", "letters", "cosine")
        .count()
        .where(F.col("count") == _COPY_KEYS)
        .groupBy("lang", F.floor(F.log2("letters")))
        # The median aggregate keeps a count per distinct value, so rounding bounds its memory use.
        .agg(F.median("letters"), F.median(F.round("cosine", 4)))
        .collect()
    )
    baselines = {name: ([0.0], [0.0]) for name in centroids}
    for name, _, median_length, median_cosine in sorted(medians):
        baselines[name][0].append(median_length)
        baselines[name][1].append(median_cosine)
    return baselines
