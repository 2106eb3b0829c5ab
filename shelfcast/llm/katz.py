"""A trigram language model with Katz backoff, for scoring texts by perplexity.

An n-gram seen c times has probability c* / (history count + RESERVED_MASS), where c* is c after Good-Turing
discounting. An unseen n-gram backs off to the next lower order, multiplied by its history's backoff weight, which
normalises the probabilities for that history to sum to 1. The remaining unigram probability mass is assigned to the
unknown word. The end-of-sequence (EOS) token also pads the start of each text.

No trigrams are pruned, not even singletons. They are keyed by (middle, last, first), which co-locates them with the
bigram counts they back off to. Shards are range-partitioned on sampled keys, so a frequent word or bigram spans many.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    sum_segments,
)
from shelfcast.llm.components import Materializer
from shelfcast.llm.packed_rows import (
    Rows,
    concatenate,
    count_by_key,
    find_key_run_offsets,
    pack_rows,
    ranks,
    sum_rows_by_key,
    take,
    unpack_rows,
    lookup_values,
)
from shelfcast.llm.sharded_tables import (
    SHARD_SCHEMA,
    LookupResponses,
    ShardLayout,
    lookup_keys,
    sum_by_key,
    map_with_responses,
)
from shelfcast.llm.tasks import (
    passing_shuffles,
    stream_rows,
    aggregate_array_sum,
    text_column,
)
from shelfcast.llm.token_blocks import (
    WordCounts,
    build_vocabulary,
    tokenize_into_blocks,
    assign_word_ids,
    compute_num_shards,
)
from shelfcast.operators.rows import add_global_row_number
from shelfcast.storage.folder import HadoopFolder
from shelfcast.storage.scratch import (
    checkpoint,
    create_scratch_dir,
    materialize_lookup,
    working_tables,
)

BLOCK_TOKENS = 1 << 20
# Higher counts are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Undiscounted counts free no mass for backoff, so each history reserves this much to avoid zero probabilities.
RESERVED_MASS = 0.1
# Additive smoothing constant for the unigram baseline.
BASE_PSEUDOCOUNT = 0.1
# Every task holds all shard bounds, at 24 bytes each. Past this limit, shards grow in size rather than number.
MAX_SHARDS = 1 << 20
_SAMPLES_PER_SHARD = 64
_PARTIAL_SCORES_SCHEMA = "shard long, doc_ids array<long>, sums binary, n_histories long, histories binary, backoffs binary"


@dataclass(frozen=True)
class KatzSummary:
    """Model statistics and shard metadata that are sent to every task.

    `discounts` has one row per n-gram order and one column per count; the last column applies to all higher counts.
    `bounds` holds the start keys of the trigram shards. A boundary can split a bigram's trigrams across shards,
    so `cut_pairs` stores those boundary bigrams with their global counts.
    """

    words: WordCounts
    n_texts: int
    discounts: np.ndarray
    bounds: np.ndarray
    cut_pairs: np.ndarray

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts[order - 1].take(counts, mode="clip")

    def pair_counts(self, shard: Rows, bigrams: Rows) -> np.ndarray:
        """Return global counts for bigrams in a shard's key range. Only those at either end can span shards."""
        counts = lookup_values(_count_bigrams(shard), bigrams)
        edge_idx = np.flatnonzero(
            (bigrams[0] <= shard[0][0]) | (bigrams[0] >= shard[0][-1])
        )
        counts[edge_idx] = np.maximum(
            counts[edge_idx], lookup_values(self.cut_pairs, take(bigrams, edge_idx))
        )
        return counts

    @property
    def unknown_probability(self) -> float:
        freed_mass = (
            self.words.counts - self.discounted(1, self.words.counts)
        ) @ self.words.sizes
        return (freed_mass + RESERVED_MASS) / (self.words.n_tokens + RESERVED_MASS)


class KatzModel:
    """A model loaded from a folder: the sharded `vocabulary`, `trigrams` and `weights` tables, and a summary."""

    def __init__(self, spark: SparkSession, folder: str):
        metadata = json.loads(HadoopFolder(spark, folder).read_text("summary.json"))
        counts, sizes = (
            np.array(metadata["words"][name], np.int64) for name in ("counts", "sizes")
        )
        bounds, boundary_bigrams = (
            np.array(metadata[name], np.int64) for name in ("bounds", "cut_pairs")
        )
        word_counts = WordCounts(counts, sizes, metadata["words"]["shards"])
        self.summary = KatzSummary(
            word_counts,
            metadata["n_texts"],
            np.array(metadata["discounts"]),
            bounds,
            boundary_bigrams,
        )
        self.vocabulary, self.trigrams, self.weights = (
            spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/{name}")
            for name in ("vocabulary", "trigrams", "weights")
        )

    @property
    def train_tokens(self) -> int:
        return self.summary.words.n_tokens


def fit_katz_model(
    docs: DataFrame,
    folder: str | None = None,
    *,
    text: str = "text",
    max_discounted: int = MAX_DISCOUNTED_COUNT,
    block_tokens: int = BLOCK_TOKENS,
) -> KatzModel:
    """Fit a model on all n-grams in `docs` and save it to a new folder (a scratch directory by default).

    A null or blank text is a single EOS token, and rows are not deduplicated. Empty input gives an empty vocabulary
    and a probability of 1 for every text. Texts are never split and use about 200 bytes of task memory per word.
    """
    with passing_shuffles(docs.sparkSession), working_tables(
        docs.sparkSession
    ) as store:
        return _fit(
            _select_texts(docs, F.lit(None), text),
            folder,
            max_discounted,
            block_tokens,
            store,
        )[0]


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (in-vocabulary), `score` (log10 probability) and `perplexity`.

    `base_score` is the log10 probability under a smoothed unigram baseline. All out-of-vocabulary words map to one
    unknown word, so also consider the fraction of known tokens when evaluating a text.

    Each input row yields one output row, even duplicates and rows with null ids. Other columns are ignored. A null or
    blank text is a single EOS token. Texts are never split and use about 200 bytes of task memory per word.
    """
    with passing_shuffles(docs.sparkSession), working_tables(
        docs.sparkSession
    ) as store:
        return _score_blocks(
            _build_encoded_blocks(
                _select_texts(docs, F.col(doc_id), text), model, block_tokens, store
            ),
            model,
            store,
        )


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    folder: str | None = None,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> tuple[KatzModel, DataFrame]:
    """Fit a model on the rows where `is_training` is true and score all rows, tokenising each text only once."""
    is_training = is_training.eqNullSafe(True)
    train_texts, holdout_texts = (
        _select_texts(docs.where(cond), F.col(doc_id), text)
        for cond in (is_training, ~is_training)
    )
    with passing_shuffles(docs.sparkSession), working_tables(
        docs.sparkSession
    ) as store:
        model, train_blocks = _fit(
            train_texts, folder, MAX_DISCOUNTED_COUNT, BLOCK_TOKENS, store
        )
        shifted_shard_id = (
            F.col("shard") + (train_blocks.agg(F.max("shard")).first()[0] or 0) + 1
        )
        holdout_blocks = _build_encoded_blocks(
            holdout_texts, model, BLOCK_TOKENS, store
        ).withColumn("shard", shifted_shard_id)
        return model, _score_blocks(train_blocks.union(holdout_blocks), model, store)


def good_turing_discounts(frequencies: np.ndarray) -> np.ndarray:
    """Compute Katz discount factors from counts of counts, given up to the maximum discounted count plus one.

    The cutoff is lowered until all factors are in (0, 1]. If no cutoff works, as in a tiny or heavily duplicated
    corpus, this falls back to absolute discounting by 0.5.
    """
    factors = np.ones(len(frequencies))
    counts = np.arange(1, len(frequencies) - 1)
    for cutoff in counts[:0:-1]:
        if (
            frequencies[1 : cutoff + 2].all()
            and (correction := (cutoff + 1) * frequencies[cutoff + 1] / frequencies[1])
            < 1
        ):
            low = counts[:cutoff]
            candidates = (
                (low + 1) * frequencies[low + 1] / (low * frequencies[low]) - correction
            ) / (1 - correction)
            if np.all((candidates > 0) & (candidates <= 1)):
                factors[low] = candidates
                return factors
    factors[counts] = 1 - 0.5 / counts
    return factors


def _select_texts(docs: DataFrame, doc_id: Column, text: str) -> DataFrame:
    return docs.select(
        doc_id.cast("long").alias("doc_id"), text_column(text).alias("text")
    )


def _fit(
    texts: DataFrame,
    folder: str | None,
    max_discounted: int,
    block_tokens: int,
    store: Materializer,
) -> tuple[KatzModel, DataFrame]:
    """Fit and save a model, and return it with the texts encoded as blocks of word ids."""
    spark = texts.sparkSession
    folder = folder or create_scratch_dir(spark)

    def save_table(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}", compression="none")
        return spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/{name}")

    with working_tables(spark) as temp_store:
        hashed_blocks = tokenize_into_blocks(texts, block_tokens, temp_store)
        vocabulary, word_counts = build_vocabulary(
            hashed_blocks, block_tokens, temp_store
        )
        blocks = assign_word_ids(
            hashed_blocks, save_table("vocabulary", vocabulary), word_counts, store
        )
    n_texts = blocks.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    token_blocks = blocks.drop("doc_ids")
    bounds = _sample_shard_bounds(
        token_blocks,
        word_counts.n_tokens,
        compute_num_shards(blocks, "n_tokens", block_tokens),
    )
    trigrams = save_table(
        "trigrams",
        sum_by_key(token_blocks, _count_trigrams, ShardLayout.cut_at(bounds)),
    )

    frequencies, boundary_bigrams = _compute_count_of_counts(
        trigrams, word_counts, bounds, max_discounted
    )
    summary = KatzSummary(
        word_counts,
        n_texts,
        np.array(list(map(good_turing_discounts, frequencies))),
        bounds,
        boundary_bigrams,
    )
    weights = sum_by_key(
        trigrams,
        lambda shard: _aggregate_by_history(unpack_rows(shard["rows"]), summary),
        ShardLayout.cut_at(bounds[:2]),
        lambda history_sums: _backoff_weights(history_sums, summary),
    )
    save_table("weights", weights)
    HadoopFolder(spark, folder).add_text(
        "summary.json", json.dumps(asdict(summary), default=np.ndarray.tolist)
    )
    return KatzModel(spark, folder), blocks


def _build_encoded_blocks(
    texts: DataFrame, model: KatzModel, block_tokens: int, store: Materializer
) -> DataFrame:
    with working_tables(texts.sparkSession) as temp_store:
        return assign_word_ids(
            tokenize_into_blocks(texts, block_tokens, temp_store),
            model.vocabulary,
            model.summary.words,
            store,
        )


def _score_blocks(
    blocks: DataFrame, model: KatzModel, store: Materializer
) -> DataFrame:
    """Score blocks by looking up all n-gram counts, then the weights of only those histories that need backoff."""
    summary = model.summary
    counts = lookup_keys(
        blocks.drop("doc_ids"),
        lambda block: _count_trigrams(block)[:3],
        model.trigrams,
        ShardLayout.cut_at(summary.bounds),
        lambda shard, keys: [
            summary.pair_counts(shard, keys[:2]),
            lookup_values(shard, keys),
        ],
    )
    blocks = store(
        map_with_responses(
            blocks,
            store(counts),
            partial(_score_seen_ngrams, summary),
            _PARTIAL_SCORES_SCHEMA,
        )
    )
    weights = lookup_keys(
        blocks.select("shard", "histories"),
        lambda block: unpack_rows(block["histories"]),
        model.weights,
        ShardLayout.cut_at(summary.bounds[:2]),
        lambda shard, histories: [
            np.log10(lookup_values(shard, histories, missing=1.0))
        ],
    )
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scored = materialize_lookup(
        map_with_responses(
            blocks.drop("histories"), weights, _apply_backoff_weights, schema
        )
    )
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def _token_keys(block: dict) -> tuple[np.ndarray, Rows]:
    """Return a block's word ids and each token's (middle, last, first) trigram key as indices into them."""
    word_ids, tokens, lengths = (
        unpack_rows(block[name])[0] for name in ("words", "tokens", "lengths")
    )
    first, eos_token = np.roll(tokens, 2), tokens[-1]
    first[lengths_to_offsets(lengths)[:-1]] = eos_token
    return word_ids, [np.roll(tokens, 1), tokens, first]


def _count_trigrams(block: dict) -> Rows:
    word_ids, keys = _token_keys(block)
    *keys, counts = count_by_key(keys)
    return [*(word_ids[column] for column in keys), counts]


def _count_bigrams(shard: Rows) -> Rows:
    starts = find_key_run_offsets(shard[:2])[:-1]
    return [*take(shard[:2], starts), np.add.reduceat(shard[3], starts)]


def _sample_shard_bounds(blocks: DataFrame, n_tokens: int, n_shards: int) -> np.ndarray:
    """Sample keys that split the trigrams into roughly equal, non-empty ranges. The choice does not affect results."""
    step = max(n_tokens // (min(n_shards, MAX_SHARDS) * _SAMPLES_PER_SHARD), 1)
    key_columns = ("middle", "last", "first")

    def sample_trigrams(block: dict) -> Iterator[dict]:
        word_ids, keys = _token_keys(block)
        indices = np.random.default_rng(block["shard"]).integers(
            block["n_tokens"], size=block["n_tokens"] // step
        )
        return (
            dict(zip(key_columns, key))
            for key in word_ids[np.stack(take(keys, indices), axis=1)]
        )

    ranked = add_global_row_number(
        checkpoint(
            stream_rows(blocks, sample_trigrams, "middle long, last long, first long")
        ),
        key_columns,
        "rank",
    )
    split_points = ranked.where(F.col("rank") % _SAMPLES_PER_SHARD == 1).toArrow()
    return np.array(
        count_by_key([split_points[name].to_numpy() for name in key_columns])
    )[:3, 1:]


def _compute_count_of_counts(
    trigrams: DataFrame,
    word_counts: WordCounts,
    bounds: np.ndarray,
    max_discounted: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a histogram of low counts for each n-gram order, and the global counts of bigrams at shard bounds."""
    n_bins = max_discounted + 2
    boundary_keys = count_by_key(list(bounds[:2]))[:2]
    n_boundary = len(boundary_keys[0])

    def build_histogram(
        counts: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(np.minimum(counts, n_bins), weights, n_bins + 1)[:n_bins]

    def accumulate(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        for shard in map(unpack_rows, batch["rows"].to_pylist()):
            *bigrams, counts = _count_bigrams(shard)
            boundary_idx = lookup_values(
                [*boundary_keys, np.arange(n_boundary)], bigrams, missing=-1
            )
            acc[boundary_idx[boundary_idx >= 0]] += counts[boundary_idx >= 0]
            acc[n_boundary:] += np.append(
                build_histogram(counts[boundary_idx < 0]), build_histogram(shard[3])
            )

    totals = aggregate_array_sum(
        trigrams, accumulate, (n_boundary + 2 * n_bins,), np.int64
    )
    boundary_counts, bigram_hist, trigram_hist = np.split(
        totals, [n_boundary, n_boundary + n_bins]
    )
    histograms = [
        build_histogram(word_counts.counts, word_counts.sizes),
        bigram_hist + build_histogram(boundary_counts),
        trigram_hist,
    ]
    return np.array(histograms), np.array([*boundary_keys, boundary_counts])


def _aggregate_by_history(shard: Rows, summary: KatzSummary) -> Rows:
    """Compute a shard's partial sums per history: n-gram counts, the mass freed by discounting, and the
    discounted lower-order counts of the same words. One-word histories use 0 as their second key.
    """

    def compute_contributions(
        order: int,
        history: Rows,
        local_counts: np.ndarray,
        global_counts: np.ndarray,
        lower_counts: np.ndarray,
    ) -> Rows:
        # When an n-gram spans several shards, each contributes in proportion to its local count.
        fraction = local_counts / global_counts
        freed_mass = global_counts - summary.discounted(order, global_counts)
        return [
            *history,
            local_counts,
            fraction * freed_mass,
            fraction * summary.discounted(order - 1, lower_counts),
        ]

    middle, last, shard_counts = _count_bigrams(shard)
    bigram_counts = np.maximum(
        shard_counts, lookup_values(summary.cut_pairs, [middle, last])
    )
    bigram_rows = compute_contributions(
        2,
        [middle, np.zeros_like(middle)],
        shard_counts,
        bigram_counts,
        summary.words.of(last),
    )
    trigram_rows = compute_contributions(
        3,
        [shard[2], shard[0]],
        shard[3],
        shard[3],
        np.repeat(bigram_counts, np.diff(find_key_run_offsets(shard[:2]))),
    )
    return sum_rows_by_key(
        concatenate([sum_rows_by_key(bigram_rows, 2), trigram_rows]), 2
    )


def _backoff_weights(history_sums: Rows, summary: KatzSummary) -> Rows:
    """Compute each history's backoff weight: the mass left for unseen words divided by their lower-order mass."""
    first, second, count, freed_mass, lower_seen_mass = history_sums
    lower_total = (
        np.where(second == 0, summary.words.n_tokens, summary.words.of(second))
        + RESERVED_MASS
    )
    return [
        first,
        second,
        (freed_mass + RESERVED_MASS)
        / (count + RESERVED_MASS)
        * lower_total
        / (lower_total - lower_seen_mass),
    ]


def _score_seen_ngrams(
    summary: KatzSummary, block: dict, answers: LookupResponses
) -> Iterator[dict]:
    """Score each token by its longest observed n-gram, and record the histories it backed off from."""
    word_ids, (middle, last, first) = _token_keys(block)
    (lengths,), trigram_idx = unpack_rows(block["lengths"]), ranks(
        [middle, last, first]
    )
    doc_offsets = lengths_to_offsets(lengths)
    word_counts = summary.words.of(word_ids)
    counts = {1: word_counts[last]} | {
        order: answers.column(order - 2, trigram_idx.max() + 1)[trigram_idx]
        for order in (2, 3)
    }
    # A history's count is the count of the lower-order n-gram ending at the previous token.
    history_counts = {
        1: np.full(len(last), summary.words.n_tokens),
        2: np.roll(counts[1], 1),
        3: np.roll(counts[2], 1),
    }
    history_counts[3][doc_offsets[:-1]] = summary.n_texts
    probabilities = np.full(len(last), summary.unknown_probability)
    backoff_idx = {}

    def score_with_backoff(order: int, token_idx: np.ndarray) -> None:
        is_seen = counts[order][token_idx] > 0
        seen = token_idx[is_seen]
        unseen = token_idx[~is_seen]
        probabilities[seen] = summary.discounted(order, counts[order][seen]) / (
            history_counts[order][seen] + RESERVED_MASS
        )
        if order > 1:
            backoff_idx[order] = unseen[history_counts[order][unseen] > 0]
            score_with_backoff(order - 1, unseen)

    score_with_backoff(3, np.arange(len(last)))
    one_word_histories = [
        word_ids[middle[backoff_idx[2]]],
        np.zeros_like(backoff_idx[2]),
    ]
    backoff_histories = concatenate(
        [
            one_word_histories,
            [word_ids[first[backoff_idx[3]]], word_ids[middle[backoff_idx[3]]]],
        ]
    )
    distinct_histories = count_by_key(backoff_histories)[:2]
    baseline_probs = (word_counts + BASE_PSEUDOCOUNT) / (
        summary.words.n_tokens + BASE_PSEUDOCOUNT * (summary.words.n_words + 1)
    )
    token_metrics = [
        np.minimum(counts[1], 1),
        np.log10(baseline_probs)[last],
        np.log10(probabilities),
    ]
    yield {
        "shard": block["shard"],
        "doc_ids": block["doc_ids"],
        "sums": pack_rows(
            [lengths, *(sum_segments(values, doc_offsets) for values in token_metrics)]
        ),
        "n_histories": len(distinct_histories[0]),
        "histories": pack_rows(distinct_histories, 2),
        "backoffs": pack_rows(
            [
                offsets_to_segment_ids(doc_offsets)[
                    np.append(backoff_idx[2], backoff_idx[3])
                ],
                ranks(backoff_histories),
            ]
        ),
    }


def _apply_backoff_weights(block: dict, answers: LookupResponses) -> Iterator[dict]:
    (*sums, scores), (doc_idx, history_idx) = unpack_rows(block["sums"]), unpack_rows(
        block["backoffs"]
    )
    log_weights = answers.column(0, block["n_histories"], np.float64)[history_idx]
    columns = [
        block["doc_ids"],
        *sums,
        scores + np.bincount(doc_idx, log_weights, len(scores)),
    ]
    return (
        dict(zip(("doc_id", "n_tokens", "n_known", "base_score", "score"), row))
        for row in zip(*columns)
    )
