"""Vectorised word tokenization and hashing for batches of text, without per-word Python objects."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    unpack_binary,
)

_NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_ALPHANUMERIC = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, in order. Text `i` spans word indices `bounds[i]:bounds[i + 1]`.

    `data` holds the concatenated texts plus eight padding bytes. `starts`, `ends` and `text_bounds` are byte
    offsets into it.
    """

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def joined(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words concatenated without separators, and the word offsets into that array."""
        lengths = self.ends - self.starts
        return np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts, lengths)
        ], lengths_to_offsets(lengths)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1


def tokenize_whitespace(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalising them. Null text produces no words."""
    return _tokenize(texts, _NOT_SPACE)


def tokenize_normalized(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words, ignoring differences in punctuation, case and whitespace."""
    return _tokenize(normalize_texts(texts), _ALPHANUMERIC)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII characters other than letters, marks and digits with spaces."""
    return pc.utf8_lower(
        pc.replace_substring_regex(texts.fill_null(""), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every n-gram of `length` values, indexed by start position. Callers must skip those that span texts."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        hashes = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        window_size += step
    return hashes


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of `data`, reading in eight-byte blocks."""
    blocks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.astype(np.uint64)
        return mix64(
            (blocks[offsets] << (64 - 8 * np.minimum(remaining, 8)))
            + remaining * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    block_offsets = 8 * concat_ranges(1, tail_counts)
    tail_hashes = hash_blocks(
        starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts)[:-1])
    )
    return hashes


def _tokenize(
    texts: pa.Array | pa.ChunkedArray, word_byte_table: bytes
) -> TokenizedTexts:
    values, text_bounds = unpack_binary(texts.fill_null(""), np.uint8)
    data = values.tobytes() + b" " * 8
    is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
    continues_word = np.concatenate([[False], is_word_byte[1:] & is_word_byte[:-1]])
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word)
    ends = np.flatnonzero(is_word_byte[:-1] & ~continues_word[1:]) + 1
    hashes = hash_spans(data, starts, ends - starts)
    return TokenizedTexts(
        data, text_bounds, starts, ends, hashes, np.searchsorted(starts, text_bounds)
    )
