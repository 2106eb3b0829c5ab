"""Multi-pattern search for short word or character sequences in texts, using a rolling hash."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from shelfcast.llm.arrays import (
    GOLDEN_RATIO_64,
    opens_run,
    concat_ranges,
    slice_by_weight,
)

_HASH_BASE_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_SLOTS_PER_RUN, _MAX_SLOT_BITS = 64, 23
_MATCH_BATCH_SIZE = 1 << 14


class ExcerptIndex:
    """An index of 64-bit hashes of the excerpts defined by `starts` and `lengths` in the source sequences.

    Excerpts are deduplicated within each sequence, keeping the first occurrence.
    """

    def __init__(
        self,
        values: np.ndarray,
        bounds: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ):
        hash_spans = _make_rolling_hasher(values)
        keys = hash_spans(starts, lengths)
        sequence_ids = np.searchsorted(bounds, starts, side="right")
        order = np.lexsort((starts, keys))
        order = order[opens_run(keys[order]) | opens_run(sequence_ids[order])]
        self.keys = keys[order]
        self.starts = starts[order]
        self.lengths = np.unique(lengths)
        # A prefix hash filter cheaply rejects most positions. Collisions only make it less selective.
        self.bits = min((_SLOTS_PER_RUN * len(order) + 1).bit_length(), _MAX_SLOT_BITS)
        self.openings = np.zeros(1 << self.bits, bool)
        self.openings[hash_spans(starts, self.lengths[:1]) >> (64 - self.bits)] = True

    def find(
        self, values: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (match positions in the given sequences, source positions of the matched excerpts)."""
        if not len(self.keys):
            return
        hash_spans = _make_rolling_hasher(values)
        min_length = self.lengths[0]
        positions = concat_ranges(
            bounds[:-1], np.maximum(np.diff(bounds) - min_length + 1, 0)
        )
        positions = positions[
            self.openings[hash_spans(positions, min_length) >> (64 - self.bits)]
        ]
        remaining_lengths = (
            bounds[np.searchsorted(bounds, positions, side="right")] - positions
        )
        for length in self.lengths:
            candidates = positions[remaining_lengths >= length]
            keys = hash_spans(candidates, length)
            first_idx = np.searchsorted(self.keys, keys)
            is_match = self.keys.take(first_idx, mode="clip") == keys
            candidates = candidates[is_match]
            first_idx = first_idx[is_match]
            counts = (
                np.searchsorted(self.keys, keys[is_match], side="right") - first_idx
            )
            for batch in slice_by_weight(counts, _MATCH_BATCH_SIZE):
                yield candidates[batch].repeat(counts[batch]), self.starts[
                    concat_ranges(first_idx[batch], counts[batch])
                ]


def _make_rolling_hasher(
    values: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a polynomial hash function over (starts, lengths) spans. Prefix sums make each hash O(1)."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), GOLDEN_RATIO_64)), out=prefix_sums[1:]
    )
    inverse_powers = (
        np.cumprod(np.full(len(values), _HASH_BASE_INVERSE)) * GOLDEN_RATIO_64
    )
    return (
        lambda starts, lengths: (prefix_sums[starts + lengths] - prefix_sums[starts])
        * inverse_powers[starts]
    )
