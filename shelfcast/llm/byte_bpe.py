"""Byte-level BPE encoding by corpus-level merge replay, and decoding.

Each task collects the distinct words in a large chunk of documents and stores their bytes as linked lists of symbols.
An inverted index maps each merge to the positions of its token pair. Merges are then applied in rank order, each at
all of its positions at once, and only the pairs adjacent to a merged symbol are reindexed. Each word is therefore
encoded once regardless of its frequency, and is never scanned for its best pair. No shuffle is required.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    opens_run,
    pack_binary,
    find_run_offsets,
    slice_by_weight,
    unpack_binary,
)
from shelfcast.llm.split_patterns import compile_split_pattern
from shelfcast.llm.tasks import PIECE_BYTES, annotate
from shelfcast.llm.vocabulary_files import read_vocabulary

# Pre-tokenization regex that the 50k byte-level vocabularies use to split text into words.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text encoded per merge replay.
SLAB_BYTES = 6 << 20
_INDEX_BATCH_SIZE = 1 << 17
_NONE = -1
# In UTF-8, non-ASCII whitespace starts with one of these four lead bytes.
_IS_NON_WHITESPACE_LEAD_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


@dataclass(frozen=True)
class ByteVocabulary:
    """BPE vocabulary whose ranks are also token ids. `pairs` is sorted, and `merged` holds each pair's merged token."""

    ranks: dict[bytes, int]
    pattern: str
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(
        cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> ByteVocabulary:
        """Build a vocabulary from trained merge ranks, which must include all 256 single bytes."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        pairs, merged = zip(*merges, (np.iinfo(np.int64).max, _NONE))
        return cls(
            ranks, pattern, np.array(pairs, np.int64), np.array(merged, np.int32)
        )

    @classmethod
    def load(
        cls,
        name: str = "byte_bpe_50k.tiktoken",
        folder: str | None = None,
        pattern: str = SPLIT_PATTERN,
    ) -> ByteVocabulary:
        """Load a vocabulary from a file with one base64-encoded token and its rank per line."""
        lines = (
            line.split() for line in read_vocabulary(name, folder).splitlines() if line
        )
        return cls.of(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def tokens_by_id(self) -> pa.Array:
        """Return the token bytes indexed by id, with null for unused ids."""
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )

    def merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token id for each pair, or -1 if the pair has no merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pair_keys)
        return np.where(self.pairs[indices] == pair_keys, self.merged[indices], _NONE)


def encode(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    text_col: str = "text",
    slab_bytes: int = SLAB_BYTES,
) -> DataFrame:
    """Add a `token_ids` column that encodes each row's full text. Special tokens are treated as ordinary text.

    Null or empty text gives an empty array. Rows are encoded independently, so duplicates and null ids are preserved,
    and empty input gives empty output. An existing `token_ids` column is replaced.
    A text is never split, and needs tens of bytes of task memory per input byte.
    """
    return annotate(
        docs,
        text_col,
        lambda texts: [_encode_chunk(texts, vocabulary)],
        "token_ids array<int>",
        slab_bytes,
    )


def decode(
    df: DataFrame, vocabulary: ByteVocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids into a `decoded` column, replacing any existing column of that name.

    The column is binary because a partial token sequence may end mid-character. An empty list decodes to empty
    bytes. A null list, or one with a null or unknown id, decodes to null.
    """
    tokens = vocabulary.tokens_by_id()

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in batches:
            for row_slice in slice_by_weight(_sequence_lengths(sequences), PIECE_BYTES):
                yield _decode_tokens(sequences[row_slice], tokens)

    return df.withColumn("decoded", decode_batches(ids_col))


def encode_and_decode(
    docs: DataFrame, vocabulary: ByteVocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and then decode in the same Python worker, so the ids are transferred to the JVM only once."""
    tokens = vocabulary.tokens_by_id()

    def round_trip(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        token_ids = _encode_chunk(texts, vocabulary)
        return token_ids, _decode_tokens(token_ids, tokens)

    return annotate(
        docs, text_col, round_trip, "token_ids array<int>, decoded binary", SLAB_BYTES
    )


def _decode_tokens(sequences: pa.Array, tokens: pa.Array) -> pa.Array:
    flat_ids = sequences.flatten()
    in_range = pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(tokens)))
    token_bytes = to_list_array(
        tokens.take(pc.if_else(in_range, flat_ids, None)),
        lengths_to_offsets(_sequence_lengths(sequences)),
    )
    return pc.if_else(sequences.is_valid(), pc.binary_join(token_bytes, b""), None)


def _sequence_lengths(sequences: pa.Array) -> np.ndarray:
    return sequences.value_lengths().fill_null(0).to_numpy()


def _encode_chunk(texts: pa.Array, vocabulary: ByteVocabulary) -> pa.Array:
    data, text_offsets = unpack_binary(texts.fill_null(""), np.uint8)
    split_points = (
        _find_safe_split_points(data, text_offsets)
        if vocabulary.pattern == SPLIT_PATTERN
        else text_offsets
    )
    segments = pack_binary(data, split_points).cast(pa.string()).dictionary_encode()
    segment_offsets = np.searchsorted(split_points, text_offsets)
    words, word_ids, word_offsets = _pretokenize(
        segments.dictionary, vocabulary.pattern
    )
    segment_tokens = _gather_and_concat_lists(
        _MergeState(words, vocabulary).run(), word_ids, word_offsets
    )
    return _gather_and_concat_lists(segment_tokens, segments.indices, segment_offsets)


def _pretokenize(
    segments: pa.Array, pattern: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each segment's word ids, and their offsets. Retains no per-word Python objects."""
    find_words = compile_split_pattern(pattern, segments).findall
    word_to_id = defaultdict(count().__next__)
    word_ids, offsets = array("i"), array("i", [0])
    for segment in segments.to_numpy(zero_copy_only=False):
        word_ids.extend(map(word_to_id.__getitem__, find_words(segment)))
        offsets.append(len(word_ids))
    return (
        pa.array(list(word_to_id), pa.binary()),
        np.asarray(word_ids),
        np.asarray(offsets),
    )


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Find offsets where the default pattern always starts a word: text boundaries and spaces before non-whitespace.

    Splitting there first means the regex only runs once per distinct segment.
    """
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = (data[:-1] == ord(" ")) & _IS_NON_WHITESPACE_LEAD_BYTE[
        data[1:]
    ]
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)


def _gather_and_concat_lists(
    lists: pa.Array, indices: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.Array:
    """Gather the lists at `indices` and concatenate each group delimited by `offsets` into one list."""
    gathered = lists.take(indices)
    return to_list_array(gathered.values, gathered.offsets.to_numpy()[offsets])


class _MergeState:
    """Doubly linked symbol lists for a batch of words, with an inverted index from merge rank to positions."""

    def __init__(self, words: pa.Array, vocabulary: ByteVocabulary):
        self.vocabulary = vocabulary
        # A word that is already in the vocabulary becomes a single symbol and needs no merges.
        whole_word_ids = np.array(
            [
                vocabulary.ranks.get(word, _NONE)
                for word in words.to_numpy(zero_copy_only=False)
            ],
            np.int32,
        )
        word_bytes, self.bounds = unpack_binary(
            pc.if_else(whole_word_ids == _NONE, words, b" "), np.uint8
        )
        byte_tokens = np.array(
            [vocabulary.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.tokens = byte_tokens[word_bytes]
        self.tokens[self.bounds[:-1][whole_word_ids != _NONE]] = whole_word_ids[
            whole_word_ids != _NONE
        ]

        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        self.before[self.bounds[:-1]] = self.after[self.bounds[1:] - 1] = _NONE
        # Rank of the pending merge at each position. Index entries with a different rank are stale.
        self.awaited = np.full(len(positions), _NONE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.due: list[int] = []
        for start in range(0, len(positions), _INDEX_BATCH_SIZE):
            self._file(positions[start : start + _INDEX_BATCH_SIZE])

    def run(self) -> pa.Array:
        """Apply all merges and return the token ids of each word."""
        while self.due:
            rank = heapq.heappop(self.due)
            positions = np.sort(np.concatenate(self.index.pop(rank)))
            positions = positions[
                (self.awaited[positions] == rank) & opens_run(positions)
            ]
            if len(positions):
                self._merge(self._without_overlaps(positions), rank)
        remaining = np.flatnonzero(self.tokens != _NONE)
        return to_list_array(
            self.tokens[remaining], np.searchsorted(remaining, self.bounds)
        )

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Resolve overlapping pairs in a run such as "aaaaa" by keeping every other one, starting from the left."""
        overlaps = self.after[positions[:-1]] == positions[1:]
        if not overlaps.any():
            return positions
        indices = np.arange(len(positions))
        run_start = np.maximum.accumulate(
            np.where(np.append(False, overlaps), 0, indices)
        )
        return positions[(indices - run_start) % 2 == 0]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.after[positions]
        preceding = self.before[positions]
        following = self.after[right_positions]
        self.tokens[positions] = rank
        self.tokens[right_positions] = self.awaited[right_positions] = self.awaited[
            positions
        ] = _NONE
        self.after[positions] = following
        self.before[following[following != _NONE]] = positions[following != _NONE]
        self._file(np.concatenate([preceding[preceding != _NONE], positions]))

    def _file(self, positions: np.ndarray) -> None:
        """Add the pairs that start at these positions to the inverted index."""
        positions = positions[self.after[positions] != _NONE]
        ranks = self.vocabulary.merges_of(
            self.tokens[positions], self.tokens[self.after[positions]]
        )
        self.awaited[positions] = ranks
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        positions, ranks = positions[order], ranks[order]
        offsets = find_run_offsets(ranks)
        for rank, (start, end) in zip(
            ranks[offsets[:-1]].tolist(), pairwise(offsets.tolist())
        ):
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.due, rank)
            self.index[rank].append(positions[start:end])
