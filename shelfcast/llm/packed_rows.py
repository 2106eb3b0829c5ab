"""Sorting, aggregation, key lookup and compression for narrow numeric tables stored as one array per column.

Keys are non-negative 64-bit integers. Other columns are either non-negative 64-bit integers or doubles.
"""

from __future__ import annotations

import io
import math
from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

from shelfcast.llm.arrays import opens_run, count_values

Rows = Sequence[np.ndarray]

# Column encodings: deltas within runs of the preceding key columns, deltas over the whole column, or plain values.
_KEY, _ASCENDING, _INTEGERS, _DOUBLES = range(4)
_LONG_RUN_LENGTH = 256


def take(rows: Rows, indices: np.ndarray | slice | list[int]) -> Rows:
    return [column[indices] for column in rows]


def concatenate(parts: Sequence[Rows]) -> Rows:
    return [np.concatenate(columns) for columns in zip(*parts)]


def sort_by_key(rows: Rows, n_key_cols: int) -> Rows:
    """Sort the rows by their first `n_key_cols` columns."""
    return take(rows, _fast_argsort(_encode_sort_keys(rows[:n_key_cols])))


def ranks(keys: Rows) -> np.ndarray:
    """Return the zero-based dense rank of each key."""
    codes = _encode_sort_keys(keys)
    order = _fast_argsort(codes)
    dense_ranks = np.empty(len(codes), np.int64)
    dense_ranks[order] = np.cumsum(opens_run(codes[order])) - 1
    return dense_ranks


def count_by_key(keys: Rows) -> Rows:
    """Return the sorted distinct keys and their counts."""
    sizes = [int(column.max(initial=0)) + 1 for column in keys]
    if math.prod(sizes) >= 2**63:
        return sum_rows_by_key([*keys, np.ones_like(keys[0])], len(keys))
    codes, counts = count_values(np.ravel_multi_index(keys, sizes))
    return [*np.unravel_index(codes, sizes), counts]


def find_key_run_offsets(keys: Rows) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the row count."""
    return np.append(
        np.flatnonzero(np.any(list(map(opens_run, keys)), axis=0)), len(keys[0])
    )


def sum_rows_by_key(rows: Rows, n_key_cols: int) -> Rows:
    """Group by the first `n_key_cols` columns and sum the rest. The result is sorted by key."""
    rows = sort_by_key(rows, n_key_cols)
    offsets = find_key_run_offsets(rows[:n_key_cols])
    return [
        *take(rows[:n_key_cols], offsets[:-1]),
        *(np.add.reduceat(column, offsets[:-1]) for column in rows[n_key_cols:]),
    ]


def lookup_values(table: Rows, keys: Rows, missing: float = 0) -> np.ndarray:
    """Look up the table's last column for each key, defaulting to `missing`. Table keys must be sorted and unique."""
    n_rows = len(table[0])
    codes = _encode_sort_keys(concatenate([table[:-1], keys]))
    order = _fast_argsort(codes[n_rows:])
    values = np.empty(len(keys[0]), table[-1].dtype)
    lookup_codes = codes[n_rows:][order]
    indices = np.searchsorted(codes[:n_rows], lookup_codes)
    indices[codes.take(indices, mode="clip") != lookup_codes] = n_rows
    values[order] = np.append(table[-1], missing)[indices]
    return values


def pack_rows(rows: Rows, n_key_cols: int = 0) -> bytes:
    """Compress rows already sorted by their first `n_key_cols` columns. Small values and key deltas take few bits."""
    encodings = [
        _KEY if i < n_key_cols else _choose_encoding(column)
        for i, column in enumerate(rows)
    ]
    streams, same_prefix = [np.array([len(rows[0]), len(rows), *encodings])], np.ones(
        len(rows[0]), bool
    )
    for encoding, column in zip(encodings, rows):
        if encoding == _KEY:
            previous = np.concatenate([[0], column])[:-1]
            column, same_prefix = column - previous * same_prefix, same_prefix & (
                column == previous
            )
        elif encoding == _ASCENDING:
            column = column - np.concatenate([[0], column])[:-1]
        streams += (
            [np.ascontiguousarray(column)]
            if encoding == _DOUBLES
            else _split_byte_streams(column)
        )
    # Flush a block after each stream so that each gets its own entropy coding.
    compressor = zstandard.ZstdCompressor(level=1).compressobj(
        sum(stream.nbytes for stream in streams)
    )
    blocks = [
        compressor.compress(stream)
        + compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for stream in streams
    ]
    return b"".join([*blocks, compressor.flush()])


def unpack_rows(packed: bytes) -> Rows:
    source = io.BytesIO(zstandard.ZstdDecompressor().decompressobj().decompress(packed))
    n_rows, n_columns = _read_array(source, np.int64, 2)
    rows, is_run_start = [], np.zeros(n_rows, bool)
    for encoding in _read_array(source, np.int64, n_columns):
        column = (
            _read_array(source, np.float64, n_rows)
            if encoding == _DOUBLES
            else _read_integers(source, n_rows)
        )
        if encoding == _KEY:
            totals = np.cumsum(column)
            if rows:
                totals -= np.maximum.accumulate((totals - column) * is_run_start)
            column, is_run_start = totals, is_run_start | (column != 0)
        rows.append(np.cumsum(column) if encoding == _ASCENDING else column)
    return rows


def _encode_sort_keys(keys: Rows) -> np.ndarray:
    """Encode each composite key as one order-preserving integer, dense-ranking leading columns if it would overflow."""
    if len(keys) == 1 or not len(keys[0]):
        return keys[0]
    codes = keys[0] - keys[0].min()
    for column in keys[1:]:
        radix = int(column.max()) + 1
        if (int(codes.max()) + 1) * radix >= 2**63:
            codes = np.unique(codes, return_inverse=True)[1]
        codes *= radix
        codes += column
    return codes


def _fast_argsort(codes: np.ndarray) -> np.ndarray | slice:
    """Speed up `argsort` by merging long sorted runs, or else by radix sorting digits packed with their row index."""
    if not (descents := _count_descents(codes)):
        return slice(None)
    if descents * _LONG_RUN_LENGTH < len(codes):
        return np.argsort(codes, kind="stable")
    row_indices = np.arange(len(codes), dtype=np.uint64)
    row_bits = len(codes).bit_length()
    order = None
    for shift in range(0, int(codes.max()).bit_length(), 64 - row_bits):
        digits = (codes if order is None else codes[order]).view(np.uint64) >> shift
        digits <<= row_bits
        digits |= row_indices
        digits.sort()
        digits &= 2**row_bits - 1
        order = digits.view(np.int64) if order is None else order[digits.view(np.int64)]
    return order


def _count_descents(values: np.ndarray) -> int:
    return np.count_nonzero(values[1:] < values[:-1])


def _choose_encoding(column: np.ndarray) -> int:
    if column.dtype.kind == "f":
        return _DOUBLES
    return _INTEGERS if _count_descents(column) else _ASCENDING


def _split_byte_streams(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the byte length of every value, then one stream per byte position for the values of each length."""
    max_length = (int(values.max(initial=0)).bit_length() + 7) // 8
    lengths = np.zeros(len(values), np.uint8)
    for length in range(max_length):
        lengths += values >= 256**length
    yield lengths
    for length in range(1, max_length + 1):
        selected = values[_mask_to_indexer(lengths == length)]
        if len(selected):
            yield from (
                (selected >> 8 * position).astype(np.uint8)
                for position in range(length)
            )


def _read_integers(source: io.BytesIO, size: int) -> np.ndarray:
    lengths = _read_array(source, np.uint8, size)
    values = np.zeros(size, np.int64)
    for length in range(1, int(lengths.max(initial=0)) + 1):
        has_length = lengths == length
        octets = np.zeros((np.count_nonzero(has_length), 8), np.uint8)
        for position in range(length):
            octets[:, position] = _read_array(source, np.uint8, len(octets))
        values[_mask_to_indexer(has_length)] = octets.view("<i8").ravel()
    return values


def _mask_to_indexer(mask: np.ndarray) -> np.ndarray | slice:
    return slice(None) if np.count_nonzero(mask) == len(mask) else mask.nonzero()[0]


def _read_array(source: io.BytesIO, dtype: type, size: int) -> np.ndarray:
    return np.frombuffer(source.read(size * np.dtype(dtype).itemsize), dtype)
