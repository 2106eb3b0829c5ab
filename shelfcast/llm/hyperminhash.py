"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space").

The high bits of an element's hash select a bucket. Each bucket's minimum hash is compressed into a 16-bit register
that stores the leading-zero count and the ten bits after the leading one. A value of 0 marks an empty bucket.
"""

from __future__ import annotations

import numpy as np

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    mix64,
    opens_run,
    offsets_to_segment_ids,
)

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# Maximum LSH false negative rate for a pair exactly at the threshold. The rate falls steeply above the threshold.
BAND_MISS_PROBABILITY = 1e-5
# Pairs estimated more than this many standard errors below the threshold are pruned without verification.
PRUNING_STANDARD_ERRORS = 5.0
_FLOAT_BITS = 53


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers for each sorted set of 64-bit hashes."""
    flat_indices = offsets_to_segment_ids(offsets) * NUM_BUCKETS + (
        hashes >> (64 - BUCKET_BITS)
    ).astype(np.int64)
    is_bucket_min = opens_run(flat_indices)
    fraction, exponent = np.frexp(
        (hashes[is_bucket_min] << BUCKET_BITS >> (64 - _FLOAT_BITS) | 1).astype(
            np.float64
        )
    )
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, NUM_BUCKETS), np.uint16)
    registers.ravel()[flat_indices[is_bucket_min]] = (
        _FLOAT_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(threshold: float) -> int:
    """Return the widest band, in registers, that meets `BAND_MISS_PROBABILITY` at the threshold, or 1 if none does."""
    valid_widths = (
        rows
        for rows in range(1, 33)
        if (1 - threshold**rows) ** (NUM_BUCKETS // rows) <= BAND_MISS_PROBABILITY
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Compute an LSH key for each band of `width` registers. The sketched sets must be non-empty."""
    num_bands = NUM_BUCKETS // width
    bands = _densify(registers)[:, : num_bands * width].reshape(-1, num_bands, width)
    keys = np.arange(num_bands, dtype=np.uint64)
    for i in range(width):
        keys = mix64(keys * GOLDEN_RATIO_64 + bands[:, :, i])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, left_sizes: np.ndarray, right: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise Jaccard estimates for the left and right sets, and the number of buckets used for each.

    Different minimum hashes can compress to the same register value, so expected collisions are subtracted.
    """
    both_empty = (left == 0).astype(np.float32) @ (right == 0).astype(np.float32).T
    matches = np.stack(
        [(registers == right).sum(axis=1, dtype=np.uint16) for registers in left]
    )
    used_buckets = NUM_BUCKETS - both_empty
    return (
        matches - both_empty - expected_collisions(left_sizes, right_sizes)
    ) / used_buckets, used_buckets


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes."""
    return (
        _leading_zero_probabilities(left_sizes)
        @ _leading_zero_probabilities(right_sizes).T
        * NUM_BUCKETS
        / (1 << MANTISSA_BITS)
    )


def may_reach_threshold(
    threshold: float,
    left: np.ndarray,
    left_sizes: np.ndarray,
    right: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the pairs whose size ratio and Jaccard estimate both allow a similarity of `threshold`."""
    estimate, used_buckets = estimate_jaccard(left, left_sizes, right, right_sizes)
    # The buckets sample the union without replacement, so estimates for small sets are almost exact.
    union_sizes = np.add.outer(left_sizes, right_sizes) / (1 + threshold)
    std_error = np.sqrt(
        threshold
        * (1 - threshold)
        / used_buckets
        * np.clip(1 - used_buckets / union_sizes, 0, 1)
    )
    size_ratios = np.divide.outer(left_sizes, right_sizes)
    passes_size_filter = np.minimum(size_ratios, 1 / size_ratios) >= threshold - 1e-9
    return passes_size_filter & (
        estimate + PRUNING_STANDARD_ERRORS * std_error + 0.25 / used_buckets
        >= threshold
    )


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """For each set size, return the probability that a bucket's minimum hash has 0, 1, 2, ... leading zeros."""
    limits = 0.5 ** np.arange(BUCKET_BITS, BUCKET_BITS + _FLOAT_BITS)
    return np.diff(np.exp(np.outer(sizes, np.log1p(-limits))))


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed pseudorandom probe sequence.

    Otherwise all short texts would collide on their empty bands. Each value is tagged with its source bucket.
    """
    bucket_ids = np.arange(NUM_BUCKETS, dtype=np.uint32)
    tagged = bucket_ids << 16 | registers
    dense = tagged.copy()
    probe_order = np.argsort(
        mix64(
            np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        ).reshape(NUM_BUCKETS, NUM_BUCKETS),
        axis=0,
    )
    row, bucket = np.nonzero(registers == 0)
    for source_buckets in probe_order:
        dense[row, bucket] = candidates = tagged[row, source_buckets[bucket]]
        still_empty = candidates & 0xFFFF == 0
        row = row[still_empty]
        bucket = bucket[still_empty]
    return dense
