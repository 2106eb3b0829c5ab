"""A count-min sketch that separates unique digests from possible duplicates.

Counters saturate at two and are stored as two bit planes: one marks counters hit at least once, the other those hit at
least twice. The sketch never underestimates, so an estimate of one guarantees that a digest is unique.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import unpack_binary
from shelfcast.llm.tasks import stream_batches, stream_groups

DEPTH = 3
# Counters per digest in each sketch row. This gives a false positive rate of about 1%.
COUNTERS_PER_DIGEST = 4
# Caps the bit plane sent to tasks at 48 MB. An overloaded sketch has more false positives, but no false negatives.
MAX_WIDTH = 1 << 27
_NUM_STRIPES = 1024
_BIT_PLANES_SCHEMA = "stripe long, once binary, again binary"


@dataclass(frozen=True)
class CountMinSketch:
    """A sketch of `DEPTH` rows of `width` counters. The `again` bitmap marks the counters greater than one."""

    width: int
    again: np.ndarray

    def may_repeat(self, digest_col: str) -> Column:
        """Return whether each digest's estimated count exceeds one. Expects a column of non-null 16-byte digests."""
        width, seen_twice = self.width, self.again

        @F.arrow_udf("boolean")
        def is_possible_duplicate(digests: pa.Array) -> pa.Array:
            byte_idx, bit_mask = _byte_index_and_mask(_counter_indices(digests, width))
            return pa.array((seen_twice[byte_idx] & bit_mask).all(axis=0))

        # Mark the UDF nondeterministic so that Catalyst does not evaluate it twice when filtering on its result.
        return is_possible_duplicate.asNondeterministic()(digest_col)


def build_count_min_sketch(
    df: DataFrame, digest_col: str, max_width: int = MAX_WIDTH
) -> CountMinSketch:
    """Build a sketch from a materialized column of 16-byte digests, merging per-task partial sketches by stripe."""
    width = min(COUNTERS_PER_DIGEST * (df.count() + 1), max_width)
    stripe_bytes = -(-DEPTH * width // (8 * _NUM_STRIPES))

    def build_partial_sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        seen, seen_twice = np.zeros((2, _NUM_STRIPES * stripe_bytes), np.uint8)
        for batch in batches:
            counters, hits = np.unique(
                _counter_indices(batch[0], width), return_counts=True
            )
            byte_idx, bit_mask = _byte_index_and_mask(counters)
            np.bitwise_or.at(
                seen_twice,
                byte_idx,
                np.where(hits > 1, bit_mask, seen[byte_idx] & bit_mask),
            )
            np.bitwise_or.at(seen, byte_idx, bit_mask)
        for stripe, (seen_bits, seen_twice_bits) in enumerate(
            zip(np.split(seen, _NUM_STRIPES), np.split(seen_twice, _NUM_STRIPES))
        ):
            if seen_bits.any():
                yield {
                    "stripe": stripe,
                    "once": seen_bits.tobytes(),
                    "again": seen_twice_bits.tobytes(),
                }

    def merge_stripe(partials: Iterator[dict]) -> Iterator[dict]:
        seen, seen_twice = np.zeros((2, stripe_bytes), np.uint8)
        for partial in partials:
            partial_seen = np.frombuffer(partial["once"], np.uint8)
            seen_twice |= np.frombuffer(partial["again"], np.uint8) | (
                seen & partial_seen
            )
            seen |= partial_seen
        yield {"stripe": partial["stripe"], "again": seen_twice.tobytes()}

    partial_sketches_df = stream_batches(
        df.select(digest_col), build_partial_sketch, _BIT_PLANES_SCHEMA
    )
    merged = np.zeros((_NUM_STRIPES, stripe_bytes), np.uint8)
    for stripe, seen_twice in stream_groups(
        partial_sketches_df, ["stripe"], [], merge_stripe, "stripe long, again binary"
    ).collect():
        merged[stripe] = np.frombuffer(seen_twice, np.uint8)
    return CountMinSketch(width, merged.ravel())


def _counter_indices(digests: pa.Array, width: int) -> np.ndarray:
    """Return each digest's counter index in each sketch row, using its two 64-bit halves for double hashing."""
    low, high = unpack_binary(digests, np.uint64)[0].reshape(-1, 2).T
    row = np.arange(DEPTH, dtype=np.uint64)[:, None]
    return ((low + row * high) % width + row * width).astype(np.int64)


def _byte_index_and_mask(counters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return counters >> 3, (1 << (counters & 7)).astype(np.uint8)
