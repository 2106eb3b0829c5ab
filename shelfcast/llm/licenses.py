"""Detect licence texts and notices using the Dice coefficient over word bigrams.

A passage A can only reach a coefficient of t with a template B if t / (2 - t) <= |A| / |B| <= (2 - t) / t. The lower
bound prunes all templates for nearly every document, because too few bigrams overlap. The upper bound limits the
passage length scanned for the remaining templates. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    opens_run,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
    count_values,
)
from shelfcast.llm.license_templates import (
    NEGATION_WORDS,
    NOTICE_PREFIXES,
    LicenseTemplate,
    standard_templates,
)
from shelfcast.llm.tasks import annotate
from shelfcast.llm.words import tokenize_normalized, hash_ngrams

_LICENSE_SCHEMA = """license string, dice double,
    license_matches array<struct<license: string, dice: double, first_word: long, end_word: long>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
    text: str = "text",
) -> DataFrame:
    """Add `license`, its `dice` score and all `license_matches` to every row. Matches can occur anywhere in the text.

    Matching ignores case, punctuation, comment markers, line breaks and the "licence"/"license" spelling. Matches do
    not overlap and are ranked by shared bigram count times Dice coefficient, with ties broken by identifier, then by
    position. The top match sets `license`. Positions are zero-based offsets in alphanumeric tokens, end exclusive.
    Negated notices, such as "not licensed" or "never released", are ignored.

    Texts without a match, including null or empty ones, get a null licence, a coefficient of 0 and no matches. Rows
    are processed independently, existing output columns are overwritten, and empty input gives an empty result.
    Texts are never split, and need tens of bytes of task memory per input byte.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold lies above 0 and at most at 1")
    index = _TemplateIndex(
        standard_templates() if templates is None else templates, threshold
    )

    def scan_batch(texts: pa.Array) -> tuple[list, ...]:
        bigrams, offsets = _hash_bigrams(texts)
        matches = [[] for _ in range(len(texts))]
        for doc_idx, candidates in index.candidates(bigrams, offsets):
            matches[doc_idx] = index.matches(
                bigrams[offsets[doc_idx] : offsets[doc_idx + 1]], candidates
            )
        best_matches = [
            doc_matches[0] if doc_matches else (None, 0.0) for doc_matches in matches
        ]
        return (
            [match[0] for match in best_matches],
            [match[1] for match in best_matches],
            matches,
        )

    return annotate(docs, text, scan_batch, _LICENSE_SCHEMA)


class _LicenseMatch(NamedTuple):
    license_id: str
    dice: float
    first_word: int
    end_word: int
    shared: int


def _without_overlaps(
    matches: Iterable[_LicenseMatch], score_fn: Callable[[_LicenseMatch], float]
) -> Iterator[_LicenseMatch]:
    """Greedily select non-overlapping matches in descending score order."""
    covered_positions = set()
    for match in sorted(matches, key=lambda match: (-score_fn(match), match)):
        if covered_positions.isdisjoint(
            positions := range(match.first_word, match.end_word)
        ):
            covered_positions.update(positions)
            yield match


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = tokenize_normalized(
        pc.replace_substring_regex(texts, "(?i)licenc", "licens")
    )
    return hash_ngrams(words.hashes, 2)[words.window_starts(2)], lengths_to_offsets(
        np.maximum(words.counts - 1, 0)
    )


def _bigrams_per_text(texts: list[str]) -> list[np.ndarray]:
    bigrams, offsets = _hash_bigrams(pa.array(texts, pa.string()))
    return [bigrams[start:end] for start, end in pairwise(offsets)]


class _TemplateIndex:
    """Each template's bigram set, plus an inverted index from bigrams to templates."""

    def __init__(self, templates: Sequence[LicenseTemplate], threshold: float):
        self.threshold = threshold
        min_size_ratio = threshold / (2 - threshold)
        self.licenses = [template.license_id for template in templates]
        bigram_sequences = _bigrams_per_text([template.text for template in templates])
        if not bigram_sequences or not all(map(len, bigram_sequences)):
            raise ValueError("a scan needs templates, each of two words or more")
        self.sets = [np.unique(sequence) for sequence in bigram_sequences]
        self.names = [
            np.unique(name)
            for name in _bigrams_per_text([template.name for template in templates])
        ]
        negations = (
            f"{negation} {prefix.split()[0]}"
            for negation in NEGATION_WORDS
            for prefix in NOTICE_PREFIXES
        )
        self.denials = set(np.concatenate(_bigrams_per_text(list(negations))).tolist())
        sizes = np.array([len(bigrams) for bigrams in self.sets])
        self.least = np.ceil(sizes * min_size_ratio - 1e-9)
        self.longest = [
            int(len(sequence) / min_size_ratio + 1e-9) for sequence in bigram_sequences
        ]

        bigrams = np.concatenate(self.sets)
        self.holders = offsets_to_segment_ids(lengths_to_offsets(sizes))[
            np.argsort(bigrams)
        ]
        vocabulary, self.holder_counts = count_values(bigrams)
        self.known, self.holder_starts = pa.array(vocabulary), lengths_to_offsets(
            self.holder_counts
        )

    def candidates(
        self, bigrams: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (text index, candidate template IDs) for each text that shares enough bigrams with a template."""
        bigram_ids = pc.index_in(bigrams, self.known).fill_null(-1).to_numpy()
        hits = np.flatnonzero(bigram_ids >= 0)
        docs = np.searchsorted(offsets, hits, side="right") - 1
        docs, bigram_ids = np.divmod(
            count_values(docs * len(self.known) + bigram_ids[hits])[0], len(self.known)
        )
        counts = self.holder_counts[bigram_ids]
        postings = self.holders[concat_ranges(self.holder_starts[bigram_ids], counts)]
        pair_keys, overlap = count_values(
            docs.repeat(counts) * len(self.sets) + postings
        )
        docs, template_ids = np.divmod(
            pair_keys[overlap >= self.least[pair_keys % len(self.sets)]], len(self.sets)
        )
        return (
            (docs[start], template_ids[start:end])
            for start, end in pairwise(find_run_offsets(docs))
        )

    def matches(
        self, bigrams: np.ndarray, candidates: np.ndarray
    ) -> list[tuple[str, float, int, int]]:
        order = np.argsort(bigrams, kind="stable")
        last_seen = np.empty(len(bigrams), np.int64)
        last_seen[order] = np.where(opens_run(bigrams[order]), -1, np.roll(order, 1))
        bigram_set = set(bigrams.tolist())
        eligible = (
            template_id
            for template_id in candidates
            if bigram_set.issuperset(self.names[template_id].tolist())
        )
        all_matches = []
        for template_id in eligible:
            all_matches += _without_overlaps(
                self._passages(bigrams, last_seen, template_id),
                lambda match: match.dice,
            )
        return [
            match[:4]
            for match in _without_overlaps(
                all_matches, lambda match: match.shared * match.dice
            )
        ]

    def _passages(
        self, bigrams: np.ndarray, last_seen: np.ndarray, template_id: int
    ) -> Iterator[_LicenseMatch]:
        """Yield the best match, if any, at each candidate start. `last_seen` holds each bigram's previous position."""
        template_bigrams = self.sets[template_id]
        name_bigrams = self.names[template_id]
        max_length = self.longest[template_id]
        in_template = np.isin(bigrams, template_bigrams)
        in_name = np.isin(bigrams, name_bigrams)
        hits = np.flatnonzero(in_template)
        hits_in_window = np.searchsorted(hits, hits + max_length) - np.arange(len(hits))
        # Only try the start of each run of hits: within a run, starting one bigram earlier never scores lower.
        for start in hits[
            (hits_in_window >= self.least[template_id])
            & (np.diff(hits, prepend=-2) > 1)
        ].tolist():
            window = slice(start, start + max_length)
            is_new = last_seen[window] < start
            overlap = np.cumsum(is_new & in_template[window])
            dice = (
                2
                * overlap
                / (np.cumsum(is_new) + len(template_bigrams))
                * (np.cumsum(is_new & in_name[window]) == len(name_bigrams))
            )
            best = int(dice.argmax())
            if dice[best] >= self.threshold and self.denials.isdisjoint(
                bigrams[max(start - 2, 0) : start].tolist()
            ):
                yield _LicenseMatch(
                    self.licenses[template_id],
                    float(dice[best]),
                    start,
                    start + best + 2,
                    int(overlap[best]),
                )
