"""Encode a corpus as blocks of token ids, and build the vocabulary that assigns those ids.

Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended to each. Words are
identified by a 63-bit hash. Ids start at 1 in descending order of frequency, so common words pack compactly and a
task can derive any word's count from its id. Out-of-vocabulary words have id 0.

A block holds complete texts: their `doc_ids` and `lengths`, the sorted distinct `words`, and the `tokens` as indices
into `words`.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges, count_values
from shelfcast.llm.components import Materializer
from shelfcast.llm.packed_rows import Rows, pack_rows, unpack_rows, lookup_values
from shelfcast.llm.sharded_tables import (
    SHARD_SCHEMA,
    LookupResponses,
    ShardLayout,
    lookup_keys,
    sum_by_key,
    map_with_responses,
)
from shelfcast.llm.tasks import stream_batches, stream_rows, slice_text_batch
from shelfcast.llm.words import tokenize_whitespace
from shelfcast.storage.scratch import working_tables

_END_HASH = 0
_BLOCK_CONTENT_SCHEMA = "doc_ids array<long>, n_tokens long, n_words long, lengths binary, words binary, tokens binary"


@dataclass(frozen=True)
class WordCounts:
    """Word frequency histogram for a vocabulary with `shards` shards.

    `counts` holds the distinct counts in descending order, and `sizes` the number of words with each count.
    A corpus of N tokens has fewer than sqrt(2N) distinct counts, regardless of vocabulary size.
    """

    counts: np.ndarray
    sizes: np.ndarray
    shards: int

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.sizes)

    @property
    def n_words(self) -> int:
        return int(self.sizes.sum())

    def of(self, ids: np.ndarray) -> np.ndarray:
        return np.append(0, self.counts)[
            np.searchsorted(lengths_to_offsets(self.sizes), ids)
        ]

    def first_ids(self, counts: np.ndarray) -> np.ndarray:
        return (
            lengths_to_offsets(self.sizes)[np.searchsorted(-self.counts, -counts)] + 1
        )


def tokenize_into_blocks(
    texts: DataFrame, block_tokens: int, store: Materializer
) -> DataFrame:
    """Materialize `doc_id` and `text` rows as blocks of word hashes. The text is read once and never shuffled."""

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        doc_ids, lengths, hashes = [], [], []
        for batch in batches:
            for chunk in slice_text_batch(batch["text"], block_tokens // 2):
                words = tokenize_whitespace(pc.ascii_lower(batch["text"][chunk]))
                doc_ids += batch["doc_id"][chunk].to_pylist()
                lengths.append(words.counts + 1)
                hashes.append(
                    np.insert(
                        (words.hashes >> 1).view(np.int64), words.bounds[1:], _END_HASH
                    )
                )
                if sum(map(len, hashes)) >= block_tokens:
                    yield _pack_block(
                        doc_ids, np.concatenate(lengths), np.concatenate(hashes)
                    )
                    doc_ids, lengths, hashes = [], [], []
        if doc_ids:
            yield _pack_block(doc_ids, np.concatenate(lengths), np.concatenate(hashes))

    def enumerate_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        return (
            block | {"place": index}
            for index, block in enumerate(build_blocks(batches))
        )

    blocks = store(
        stream_batches(
            texts, enumerate_blocks, f"place long, {_BLOCK_CONTENT_SCHEMA}"
        ).withColumn("task", F.spark_partition_id())
    )
    n_tasks = (blocks.agg(F.max("task")).first()[0] or 0) + 1
    return blocks.withColumn("shard", F.col("place") * n_tasks + F.col("task")).drop(
        "place", "task"
    )


def build_vocabulary(
    blocks: DataFrame, shard_size: int, store: Materializer
) -> tuple[DataFrame, WordCounts]:
    """Return a sharded table mapping each word hash in the blocks to its id, and the word counts for those ids."""

    def count_words(block: dict) -> Rows:
        return [
            *unpack_rows(block["words"]),
            np.bincount(*unpack_rows(block["tokens"])),
        ]

    def build_histogram(shard: dict) -> Iterator[dict]:
        for count, size in zip(*count_values(unpack_rows(shard["rows"])[1])):
            yield {"shard": shard["shard"], "count": count, "size": size}

    n_shards = compute_num_shards(blocks, "n_words", shard_size)
    sharded_counts = store(
        sum_by_key(
            blocks.select("shard", "words", "tokens"),
            count_words,
            ShardLayout.even(n_shards),
        )
    )
    histograms = stream_rows(
        sharded_counts, build_histogram, "shard long, count long, size long"
    )
    totals = (
        histograms.groupBy("count")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    word_counts = WordCounts(
        totals["count"].to_numpy(), totals["size"].to_numpy(), n_shards
    )

    def assign_ids(shard: dict) -> Iterator[dict]:
        hashes, counts = unpack_rows(shard["rows"])
        (distinct_counts, sizes), ids = count_values(counts), np.empty_like(counts)
        ids[np.argsort(counts, kind="stable")] = concat_ranges(
            word_counts.first_ids(distinct_counts) + shard["taken"], sizes
        )
        yield {"shard": shard["shard"], "rows": pack_rows([hashes, ids], 1)}

    # Within the id range for each count, a shard's ids start after those assigned to earlier shards.
    id_offset = F.sum("size").over(
        Window.partitionBy("count").orderBy("shard")
    ) - F.col("size")
    offsets_by_count = F.expr(
        "sort_array(collect_list(struct(count, taken))).taken AS taken"
    )
    offsets = (
        histograms.withColumn("taken", id_offset).groupBy("shard").agg(offsets_by_count)
    )
    return (
        stream_rows(sharded_counts.join(offsets, "shard"), assign_ids, SHARD_SCHEMA),
        word_counts,
    )


def assign_word_ids(
    blocks: DataFrame,
    vocabulary: DataFrame,
    word_counts: WordCounts,
    store: Materializer,
) -> DataFrame:
    """Replace the word hashes in each block with vocabulary ids and materialize the result."""

    def encode_block(block: dict, responses: LookupResponses) -> Iterator[dict]:
        ids, indices = np.unique(
            responses.column(0, block["n_words"]), return_inverse=True
        )
        (tokens,) = unpack_rows(block["tokens"])
        yield block | {
            "n_words": len(ids),
            "words": pack_rows([ids], 1),
            "tokens": pack_rows([indices[tokens]]),
        }

    word_ids = lookup_keys(
        blocks.select("shard", "words"),
        lambda block: unpack_rows(block["words"]),
        vocabulary,
        ShardLayout.even(word_counts.shards),
        lambda shard, hashes: [lookup_values(shard, hashes)],
    )
    with working_tables(blocks.sparkSession) as store_temp:
        return store(
            map_with_responses(
                blocks.drop("words"),
                store_temp(word_ids),
                encode_block,
                f"shard long, {_BLOCK_CONTENT_SCHEMA}",
            )
        )


def compute_num_shards(blocks: DataFrame, count_col: str, shard_size: int) -> int:
    """Return the number of shards needed at `shard_size` entries each, with a minimum of one per core."""
    total = blocks.agg(F.sum(count_col)).first()[0] or 0
    return max(
        math.ceil(total / shard_size),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )


def _pack_block(
    doc_ids: list[int | None], lengths: np.ndarray, hashes: np.ndarray
) -> dict:
    tokens, words = pd.factorize(hashes, sort=True)
    return {
        "doc_ids": doc_ids,
        "n_tokens": len(hashes),
        "n_words": len(words),
        "lengths": pack_rows([lengths]),
        "words": pack_rows([words], 1),
        "tokens": pack_rows([tokens]),
    }
