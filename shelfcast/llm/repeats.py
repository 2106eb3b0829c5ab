"""Detect and remove duplicate passages by iteratively doubling the n-gram length.

An n-gram can only be a duplicate if both of its halves are. All short n-grams are counted first, then the duplicates
are extended to twice the length and counted again, for as long as candidates remain.

Documents are partitioned into blocks of bounded size. At each level, blocks send their candidate keys to shards,
which respond with the duplicate keys; see `key_exchange`. A block sends each key at most twice to limit skew: even
a passage shared by a third of the corpus costs its shard only two keys per sender.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import (
    to_list_array,
    opens_run,
    pack_binary,
    sum_segments,
    unpack_binary,
)
from shelfcast.llm.key_exchange import (
    RESPONSE_SCHEMA,
    Exchange,
    earlier_keys_query,
    duplicate_keys_query,
)
from shelfcast.llm.tasks import text_column
from shelfcast.llm.words import TokenizedTexts, tokenize_whitespace, hash_ngrams
from shelfcast.session import create_empty_df
from shelfcast.storage.scratch import materialize_lookup, working_tables

BLOCK_BYTES = 6 << 20
_REMOVAL_SCHEMA = "text string, n_words long, n_removed long, removed_spans array<struct<first_word: long, end_word: long>>"
_MAX_DOC_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class _RepeatLevel:
    """Per-block keys of the duplicate n-grams of one length. Length 0 is the initial state, before the first level."""

    length: int
    key_type: type
    answers: DataFrame


def remove_repeats(
    docs: DataFrame,
    window: int = 20,
    min_window: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every n-gram of `window` words that also starts earlier in the same document or in one with a lower id.

    Words are split on ASCII whitespace, and duplicates are detected on the original input. Doubling starts at or
    slightly above `min_window` words and stops at `window`, since any longer duplicate consists of duplicate windows.
    Intermediate levels only prune candidates, so 32-bit keys are sufficient. The final level confirms duplicates
    using 64-bit keys, sharded by a second hash.

    Returns one row per input row, with the remaining text, `n_words`, `n_removed` and `removed_spans` (zero-based,
    end-exclusive word indices), replacing any columns with those names. Null or empty texts and texts shorter than
    `window` words are unchanged, as is the formatting around a removed span. Rows sharing an id are ordered by text,
    so a duplicate row counts as a repeat. Null ids sort last. Empty input gives an empty result.
    A text is never split across tasks, and needs tens of bytes of task memory per input byte.
    """
    if window < 1 or min_window < 2:
        raise ValueError(
            "a window has at least one word, and doubling starts from at least two"
        )
    lengths = [window]
    while (half_length := math.ceil(lengths[0] / 2)) >= min_window:
        lengths.insert(0, half_length)

    blocks, exchange = _partition_into_blocks(docs, id_col, text_col, block_bytes)
    level = _RepeatLevel(
        0, np.uint32, create_empty_df(docs.sparkSession, RESPONSE_SCHEMA)
    )
    for length in lengths[:-1]:
        level = _extend_repeats(blocks, exchange, level, length, np.uint32)

    def deduplicate_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        rows, words = _read_block(rows)
        starts = words.window_starts(window)
        earlier_keys = unpack_binary(responses["keys"], np.uint64)[0]
        keys = np.concatenate([earlier_keys, hash_ngrams(words.hashes, window)[starts]])
        duplicate_starts = starts[
            pd.Series(keys).duplicated().to_numpy()[len(earlier_keys) :]
        ]
        return pa.table(
            {
                "others": rows["others"],
                **_remove_windows(rows["text"], words, duplicate_starts, window),
            }
        )

    schema = StructType([blocks.schema["others"], *StructType.fromDDL(_REMOVAL_SCHEMA)])
    earlier_occurrences = _find_earlier_occurrences(blocks, exchange, level, window)
    result = _map_blocks(
        blocks, exchange, earlier_occurrences, deduplicate_block, schema
    )
    added_cols = schema.names[2:]
    retained_cols = [name for name in docs.columns if name.lower() not in added_cols]
    columns = [
        (F.col("text") if name == text_col else F.col("others")[name]).alias(name)
        for name in retained_cols
    ]
    return result.select(*columns, *added_cols)


def find_longest_repeats(
    docs: DataFrame,
    min_window: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Double the n-gram length from `min_window` until no duplicates remain, to help choose a corpus's window size.

    Returns `doc_id` and `repeat_words`, the largest tested length at which the document has an n-gram that occurs
    at least twice in the corpus. Documents without duplicates are omitted, and rows sharing an id (including null)
    count as one document. Null or empty texts have no n-grams, and empty input gives an empty result.
    """
    blocks, exchange = _partition_into_blocks(
        docs.select(id_col, text_col), id_col, text_col, block_bytes
    )
    level = _RepeatLevel(
        0, np.uint64, create_empty_df(docs.sparkSession, RESPONSE_SCHEMA)
    )
    level_matches = []
    with working_tables(docs.sparkSession) as store:
        while not level_matches or not level.answers.isEmpty():
            length = 2 * level.length or min_window
            level = _RepeatLevel(
                length,
                np.uint64,
                store(
                    _extend_repeats(blocks, exchange, level, length, np.uint64).answers
                ),
            )
            level_matches.append(_find_docs_with_repeats(blocks, exchange, level))
        longest = (
            reduce(DataFrame.union, level_matches)
            .groupBy("doc_id")
            .agg(F.max("length").alias("repeat_words"))
        )
        return materialize_lookup(longest)


def _partition_into_blocks(
    docs: DataFrame, id_col: str, text_col: str, block_bytes: int
) -> tuple[DataFrame, Exchange]:
    """Assign each row to a block and build the key exchange. All levels in a plan reuse one shuffle of the texts."""
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 128)).first()[0]
        or 0
    )
    n_blocks = max(
        math.ceil(total_bytes / block_bytes),
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    blocks = docs.select(
        F.pmod(
            F.xxhash64(id_col, F.when(F.isnull(id_col), F.col(text_col))),
            F.lit(n_blocks),
        ).alias("block"),
        F.col(id_col).cast("long").alias("doc_id"),
        text_column(text_col).alias("text"),
        F.struct("*").dropFields(text_col).alias("others"),
    )
    return blocks, Exchange.between(n_blocks)


def _map_blocks(
    blocks: DataFrame,
    exchange: Exchange,
    responses: DataFrame,
    transform: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup each block's rows with its responses and apply `transform` to produce rows matching `schema`.

    Spark rotates through idle workers, and each would otherwise retain the memory allocated for a block. Both pools
    are therefore released after each block: Arrow's default pool for tables, and the system pool for NumPy arrays.
    """

    def transform_block(rows: pa.Table, block_responses: pa.Table) -> pa.Table:
        result = transform(rows, block_responses)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return result

    return (
        exchange.grouped(blocks, "block")
        .cogroup(exchange.grouped(responses, "block"))
        .applyInArrow(transform_block, schema)
    )


def _read_block(rows: pa.Table) -> tuple[pa.Table, TokenizedTexts]:
    rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows, tokenize_whitespace(rows["text"])


def _candidates(
    words: TokenizedTexts, length: int, half_length: int, duplicate_keys: np.ndarray
) -> np.ndarray:
    """Return the start indices of n-grams whose first and last `half_length` words are both duplicates."""
    starts = words.window_starts(length)
    if not half_length:
        return starts
    keys = hash_ngrams(words.hashes, half_length).astype(duplicate_keys.dtype)
    is_duplicate = pc.is_in(keys, pa.array(duplicate_keys)).to_numpy(
        zero_copy_only=False
    )
    return starts[is_duplicate[starts] & is_duplicate[starts + length - half_length]]


def _extend_repeats(
    blocks: DataFrame,
    exchange: Exchange,
    level: _RepeatLevel,
    length: int,
    key_type: type,
) -> _RepeatLevel:
    """Find duplicate n-grams of `length` words by extending the duplicates in `level`."""
    half_length = level.length
    half_key_type = level.key_type

    def build_requests(rows: pa.Table, responses: pa.Table) -> pa.Table:
        words = tokenize_whitespace(rows["text"])
        starts = _candidates(
            words,
            length,
            half_length,
            unpack_binary(responses["keys"], half_key_type)[0],
        )
        hashes = np.sort(hash_ngrams(words.hashes, length)[starts])
        hashes = np.concatenate([hashes[:2], hashes[2:][hashes[2:] != hashes[:-2]]])
        return exchange.messages(
            rows["block"][0], exchange.shard_of(hashes), keys=hashes.astype(key_type)
        )

    query = duplicate_keys_query(key_type)
    requests = _map_blocks(
        blocks, exchange, level.answers, build_requests, exchange.fields(query)
    )
    return _RepeatLevel(length, key_type, exchange.answers(requests, query))


def _find_earlier_occurrences(
    blocks: DataFrame, exchange: Exchange, level: _RepeatLevel, length: int
) -> DataFrame:
    """Extend to the final length and return, per block, the keys of n-grams that occur earlier in another block."""
    half_length = level.length
    half_key_type = level.key_type

    def build_requests(rows: pa.Table, responses: pa.Table) -> pa.Table:
        rows, words = _read_block(rows)
        starts = _candidates(
            words,
            length,
            half_length,
            unpack_binary(responses["keys"], half_key_type)[0],
        )
        keys = hash_ngrams(words.hashes, length)
        starts = starts[~pd.Series(keys[starts]).duplicated().to_numpy()]
        shard_ids = exchange.shard_of(hash_ngrams(~words.hashes, length)[starts])
        order = np.argsort(shard_ids, kind="stable")
        doc_ids = (
            rows["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()[words.text_of(starts)]
        )
        return exchange.messages(
            rows["block"][0],
            shard_ids[order],
            keys=keys[starts[order]],
            ids=doc_ids[order],
        )

    query = earlier_keys_query()
    requests = _map_blocks(
        blocks, exchange, level.answers, build_requests, exchange.fields(query)
    )
    return exchange.answers(requests, query)


def _find_docs_with_repeats(
    blocks: DataFrame, exchange: Exchange, level: _RepeatLevel
) -> DataFrame:
    """Return the documents that contain a duplicate n-gram at this level."""
    length, key_type = level.length, level.key_type

    def find_doc_ids(rows: pa.Table, responses: pa.Table) -> pa.Table:
        words = tokenize_whitespace(rows["text"])
        starts = _candidates(
            words, length, length, unpack_binary(responses["keys"], key_type)[0]
        )
        return rows.select(["doc_id"]).take(np.unique(words.text_of(starts)))

    matching_docs = _map_blocks(
        blocks, exchange, level.answers, find_doc_ids, "doc_id long"
    )
    return matching_docs.withColumn("length", F.lit(length))


def _remove_windows(
    texts: pa.ChunkedArray, words: TokenizedTexts, starts: np.ndarray, window: int
) -> dict[str, pa.Array]:
    """Merge the windows at the sorted `starts` into spans, and remove each span with its trailing whitespace."""
    text_indices = words.text_of(starts)
    is_new_span = opens_run(text_indices) | (np.diff(starts, prepend=0) > window)
    first_word = starts[is_new_span]
    end_word = starts[np.roll(is_new_span, -1)] + window
    text_indices = text_indices[is_new_span]
    span_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))

    n_bytes = words.text_bounds[-1]
    start_byte = words.starts[first_word]
    end_byte = np.minimum(
        np.append(words.starts, n_bytes)[end_word], words.text_bounds[text_indices + 1]
    )
    segment_lengths = np.diff(
        np.concatenate(
            [[0], np.column_stack([start_byte, end_byte]).ravel(), [n_bytes]]
        )
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    bytes_removed = np.append(0, np.cumsum(end_byte - start_byte))[span_offsets]
    remaining = pack_binary(
        np.frombuffer(words.data, np.uint8, n_bytes)[keep_mask],
        words.text_bounds - bytes_removed,
    ).cast(pa.string())

    spans = [
        first_word - words.bounds[text_indices],
        end_word - words.bounds[text_indices],
    ]
    return {
        "text": pc.if_else(texts.is_valid(), remaining, None),
        "n_words": words.counts,
        "n_removed": sum_segments(end_word - first_word, span_offsets),
        "removed_spans": to_list_array(
            pa.StructArray.from_arrays(spans, ["first_word", "end_word"]), span_offsets
        ),
    }
