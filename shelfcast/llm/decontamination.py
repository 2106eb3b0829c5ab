"""Detect verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Each corpus passage is compared with the benchmark passages by cosine similarity in a latent space. The same scan also
looks up exact matches of excerpts and whole items, since common words can give even a verbatim copy a low similarity.
Candidates are verified by their longest common subsequence with the item and by searching nearby for its answer. The
corpus is never shuffled, and a single scan covers the whole benchmark. A small benchmark is shipped in the task
closure. A larger one is written to shared storage in size-bounded blocks; each task then projects a batch of texts
once and compares it with each block in turn.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from unicodedata import east_asian_width

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import opens_run, concat_ranges
from shelfcast.llm.excerpts import ExcerptIndex
from shelfcast.llm.latent_space import (
    PASSAGE_WORDS,
    STRIDE_WORDS,
    LatentSpace,
    Passages,
    fit_latent_space,
    hashes_to_term_ids,
)
from shelfcast.llm.tasks import (
    stream_batches,
    text_column,
    slice_text_batch,
    temp_column_name,
)
from shelfcast.llm.words import TokenizedTexts, tokenize_normalized, hash_ngrams
from shelfcast.session import create_empty_df
from shelfcast.sources.file_systems import FileAccess, resolve_location
from shelfcast.storage.scratch import create_scratch_dir, materialize_lookup

BLOCK_BYTES = 4 << 20
# Bytes of text a task buffers per pass over the stored benchmark blocks. Projection expands this about eightfold.
SLAB_BYTES = 16 << 20
_LEAKS_SCHEMA = """doc_id long, item_id long, cosine double, overlap double, answer_found boolean, near_word long,
    is_leak boolean"""
_LEAK_COLUMNS = [field.split()[0] for field in _LEAKS_SCHEMA.split(",")]
_SCORE_BATCH_SIZE = 1 << 19
_PAIR_BATCH_SIZE = 4096
# Per-row overhead: even the shortest text occupies a full passage.
_MIN_TEXT_BYTES = 64


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a text span matches a benchmark item.

    Overlap is the fraction of the item covered by its longest common subsequence with the span. Words are IDF-weighted
    so that chance matches on stop words such as "the" and "of" contribute little.
    """

    # Minimum cosine similarity for two full passages to be a candidate. Scaled down for items shorter than a passage.
    cosine: float = 0.3
    overlap: float = 0.6
    # Lower overlap threshold used when the answer is also present, which catches paraphrased questions.
    overlap_with_answer: float = 0.4
    # An exact match of this many consecutive words is a leak regardless of the item's length.
    quoted_words: int = 16
    # An item without an answer is treated as a completion task, with this many trailing words as its answer.
    closing_words: int = 3
    # Shorter items are only matched exactly, since their paraphrases are indistinguishable from ordinary prose.
    least_words: int = 5
    # Minimum alphanumeric length for a character match, about five short words. Wide East Asian characters count as 3.
    least_letters: int = 20


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    answer: str | None = None,
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per match between a document row and a `benchmark` item (`item_id`, `text`, optional `answer`).

    The output has `doc_id`, `item_id`, the passages' `cosine`, `overlap`, `answer_found` and `near_word`, the match's
    approximate word offset. Matching ignores case, punctuation and whitespace. Null or empty texts on either side never
    match. Duplicate rows produce duplicate results, null ids are passed through, and other columns are ignored. If
    either input is empty, the result is empty.

    In scripts without spaces, a whole clause is tokenized as one word. Items with fewer than `rule.quoted_words` words
    and at least `rule.least_letters` characters are therefore also matched by character, ignoring word boundaries. Items
    below both that length and `rule.least_words` are matched by exact words, and count as leaks only if the answer is
    nearby and their combined length is sufficient. Otherwise the match may be coincidental, and `is_leak` is false.

    Texts are never split, and each input byte takes tens of bytes of task memory.
    """
    corpus_df = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), text_column(text).alias("text")
    )
    answer_expr = text_column(answer) if answer else F.lit(None).cast("string")
    items_df = benchmark.select(
        F.col("item_id").cast("long"),
        text_column("text").alias("text"),
        answer_expr.alias("answer"),
    )
    benchmark_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "text", "answer")) + 16)
    ).first()[0]
    if not benchmark_bytes:
        return create_empty_df(docs.sparkSession, _LEAKS_SCHEMA)

    space = fit_latent_space(corpus_df, items_df)
    num_blocks = math.ceil(benchmark_bytes / block_bytes)
    if num_blocks == 1:
        searchers, buffer_bytes = [
            _BenchmarkBlockSearcher(items_df.distinct().toArrow(), space, rule)
        ], 0
    else:
        searchers, buffer_bytes = (
            _BenchmarkStore(items_df.distinct(), num_blocks, space, rule),
            SLAB_BYTES,
        )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for chunks in _rebatch_by_bytes(batches, buffer_bytes):
            projected_chunks = [_ProjectedDocs.of(chunk, space) for chunk in chunks]
            leaks = (
                leak
                for searcher in searchers
                for chunk in projected_chunks
                for leak in searcher.leaks(chunk)
            )
            yield from (dict(zip(_LEAK_COLUMNS, leak)) for leak in leaks)
            projected_chunks.clear()

    return materialize_lookup(
        stream_batches(corpus_df, search_partition, _LEAKS_SCHEMA)
    )


def flag_contaminated(
    docs: DataFrame, leaks: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Add a `contaminated` flag and the `item_id` and `overlap` of each row's best-matching leak (null and 0 if none).

    `short_matches` counts matched items that are too short to be evidence of a leak.
    Ties on overlap go to the smaller item id. Rows with the same id, including null, get the same result.
    Existing columns with these names are overwritten.
    """
    join_key = temp_column_name()
    best_leak_col = temp_column_name()
    short_count_col = temp_column_name()
    sort_key = F.struct((-F.col("overlap")).alias("lack"), "item_id", "overlap")
    leak_summary_df = leaks.groupBy(F.col("doc_id").alias(join_key)).agg(
        F.min(F.when(F.col("is_leak"), sort_key)).alias(best_leak_col),
        F.count_distinct(F.when(~F.col("is_leak"), F.struct("item_id"))).alias(
            short_count_col
        ),
    )
    joined_df = docs.join(
        materialize_lookup(leak_summary_df),
        F.col(doc_id).eqNullSafe(F.col(join_key)),
        "left",
    )
    return joined_df.withColumns(
        {
            "contaminated": F.col(best_leak_col).isNotNull(),
            "item_id": F.col(best_leak_col)["item_id"],
            "overlap": F.coalesce(F.col(best_leak_col)["overlap"], F.lit(0.0)),
            "short_matches": F.coalesce(F.col(short_count_col), F.lit(0)),
        }
    ).drop(join_key, best_leak_col, short_count_col)


def drop_contaminated(
    docs: DataFrame, leaks: DataFrame, doc_id: str = "doc_id"
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, preserving all columns."""
    join_key = temp_column_name()
    contaminated_ids_df = materialize_lookup(
        leaks.where("is_leak").select(F.col("doc_id").alias(join_key)).distinct()
    )
    return docs.join(
        contaminated_ids_df, F.col(doc_id).eqNullSafe(F.col(join_key)), "left_anti"
    )


def weighted_lcs(item: np.ndarray, weights: np.ndarray, region: np.ndarray) -> float:
    """Return the maximum total weight of a common subsequence of `item` and `region`."""
    region = region[np.isin(region, item)]
    scores = np.zeros(len(region) + 1)
    for word, weight in zip(item, weights):
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weight * (region == word))
        )
    return float(scores[-1])


def _rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], slab_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Slice batches into small chunks and buffer them, flushing whenever the buffer reaches `slab_bytes`."""
    buffer, buffered_bytes = [], 0
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_text_batch(batch["text"])
    ):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes + len(chunk) * _MIN_TEXT_BYTES
        if buffered_bytes >= slab_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


@dataclass(frozen=True)
class _ProjectedDocs:
    """The tokens, passages and latent embeddings of a batch of documents, reusable across benchmark blocks."""

    doc_ids: pa.Array
    words: TokenizedTexts
    passages: Passages
    points: np.ndarray

    @classmethod
    def of(cls, docs: pa.RecordBatch, space: LatentSpace) -> _ProjectedDocs:
        passages = Passages.of(words := tokenize_normalized(docs["text"]))
        return cls(docs["doc_id"], words, passages, space.project(passages.terms))


class _BenchmarkStore:
    """A benchmark partitioned into blocks in shared storage. Iterating in a task loads one block at a time."""

    def __init__(
        self, items: DataFrame, blocks: int, space: LatentSpace, rule: LeakRule
    ):
        items_dir = f"{create_scratch_dir(items.sparkSession)}/items"
        bucketed_df = items.withColumn(
            "block", F.pmod(F.xxhash64("item_id", "text", "answer"), F.lit(blocks))
        )
        bucketed_df.repartition("block").write.partitionBy("block").parquet(
            items_dir, compression="zstd"
        )
        self.root = resolve_location(items.sparkSession, items_dir)
        self.access = FileAccess.of(items.sparkSession)
        self.blocks = blocks
        self.space = space
        self.rule = rule

    def __iter__(self) -> Iterator[_BenchmarkBlockSearcher]:
        for block_dir in (f"{self.root}/block={block}" for block in range(self.blocks)):
            for name in (
                entry.base_name
                for entry in self.access.entries(block_dir)
                if entry.extension == "parquet"
            ):
                with self.access.open(f"{block_dir}/{name}") as file:
                    items = pq.ParquetFile(pa.BufferReader(file.read())).read(
                        use_threads=False
                    )
                yield _BenchmarkBlockSearcher(items, self.space, self.rule)


class _BenchmarkBlockSearcher:
    """Indexes one block of benchmark items and searches documents for them."""

    def __init__(self, items: pa.Table, space: LatentSpace, rule: LeakRule):
        self.space = space
        self.rule = rule
        self.item_ids = items["item_id"].to_pylist()
        self.words = tokenize_normalized(items["text"])
        self.answers = tokenize_normalized(items["answer"])
        passages = self.all_passages = Passages.of(self.words)
        has_min_words = self.words.counts[passages.owners] >= rule.least_words
        self.passages = Passages(
            passages.owners[has_min_words],
            passages.offsets[has_min_words],
            passages.terms[has_min_words],
        )
        length_ratios = np.minimum(
            self.words.counts[self.passages.owners] / PASSAGE_WORDS, 1
        )
        self.least_cosines = rule.cosine * np.sqrt(length_ratios)
        # Projection retains only part of each passage's norm. Divide by the squared norm so an exact copy has cosine 1.
        embeddings = space.project(self.passages.terms)
        self.probes = (
            embeddings.T
            / ((embeddings**2).sum(axis=1).clip(1e-12) * self.least_cosines)
        ).astype(np.float32)
        word_counts = self.words.counts
        ngram_sizes = np.minimum(word_counts, rule.quoted_words)
        ngram_counts = np.where(
            word_counts >= max(rule.least_words, 1), word_counts - ngram_sizes + 1, 0
        )
        starts = concat_ranges(self.words.bounds[:-1], ngram_counts)
        self.quotes = ExcerptIndex(
            self.words.hashes,
            self.words.bounds,
            starts,
            ngram_sizes.repeat(ngram_counts),
        )
        text_bytes, word_bounds = self.words.joined()
        bounds = self.letter_bounds = word_bounds[self.words.bounds]
        char_match_items = np.flatnonzero(
            (word_counts > 0) & (word_counts < max(rule.quoted_words, rule.least_words))
        )
        char_match_items = char_match_items[
            [
                _weighted_letter_count(text_bytes[bounds[item] : bounds[item + 1]])
                >= rule.least_letters
                for item in char_match_items
            ]
        ]
        self.spellings = ExcerptIndex(
            text_bytes,
            bounds,
            bounds[char_match_items],
            np.diff(bounds)[char_match_items],
        )
        tiny_items = np.setdiff1d(
            np.flatnonzero((word_counts > 0) & (word_counts < rule.least_words)),
            char_match_items,
        )
        self.tiny_items = ExcerptIndex(
            self.words.hashes,
            self.words.bounds,
            self.words.bounds[tiny_items],
            word_counts[tiny_items],
        )

    def leaks(self, docs: _ProjectedDocs) -> list[tuple]:
        words, passages = docs.words, docs.passages
        best_matches, seen = {}, set()
        for cosine, doc, item, start in chain(
            self._similar(passages, docs.points), self._quoted(words, passages)
        ):
            best_overlap = best_matches.get((doc, item), (0, 0))[1]
            if (
                best_overlap < 1
                and (candidate_key := (doc, item, start // STRIDE_WORDS)) not in seen
            ):
                seen.add(candidate_key)
                overlap, has_answer, is_leak = self._compare(
                    item, _get_word_hashes(words, doc), start
                )
                if is_leak and overlap > best_overlap:
                    best_matches[doc, item] = (
                        cosine,
                        overlap,
                        has_answer,
                        max(start, 0),
                        True,
                    )
        for cosine, doc, item, start in self._spelled(words, passages):
            if best_matches.get((doc, item), (0, 0))[1] < 1:
                best_matches[doc, item] = (
                    cosine,
                    1.0,
                    self._spells_answer(item, words, doc, start),
                    start,
                    True,
                )
        for cosine, doc, item, start in self._mentioned(words, passages):
            has_answer = len(
                _get_word_hashes(self.answers, item)
            ) > 0 and self._spells_answer(item, words, doc, start)
            if (doc, item) not in best_matches or has_answer > best_matches[doc, item][
                2
            ]:
                best_matches[doc, item] = (
                    cosine,
                    1.0,
                    has_answer,
                    start,
                    has_answer and self._is_long_with_answer(item),
                )
        return [
            (docs.doc_ids[doc].as_py(), self.item_ids[item], *leak)
            for (doc, item), leak in best_matches.items()
        ]

    def _similar(
        self, passages: Passages, points: np.ndarray
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield (cosine, doc, item, start offset in the document) for similar passages, by descending cosine."""
        for cosine, row, column in sorted(
            self._candidates(passages, points), reverse=True
        ):
            start = int(passages.offsets[row] - self.passages.offsets[column])
            yield cosine, int(passages.owners[row]), int(
                self.passages.owners[column]
            ), start

    def _quoted(
        self, words: TokenizedTexts, passages: Passages
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield (cosine, doc, item, start) for exact `quoted_words`-gram or whole shorter item matches, at any cosine."""
        for match_positions, source_positions in self.quotes.find(
            words.hashes, words.bounds
        ):
            docs = words.text_of(match_positions)
            items = self.words.text_of(source_positions)
            doc_offsets = match_positions - words.bounds[docs]
            item_offsets = source_positions - self.words.bounds[items]
            starts = doc_offsets - item_offsets
            order = np.lexsort((starts, items, docs))
            unique_idx = order[
                opens_run(docs[order])
                | opens_run(items[order])
                | opens_run(starts[order])
            ]
            terms = passages.terms[
                passages.holding(docs[unique_idx], doc_offsets[unique_idx])
            ]
            cosines = self._cosines(
                terms,
                self.passages.terms[
                    self.passages.holding(items[unique_idx], item_offsets[unique_idx])
                ],
            )
            yield from zip(
                cosines.tolist(),
                docs[unique_idx].tolist(),
                items[unique_idx].tolist(),
                starts[unique_idx].tolist(),
            )

    def _spelled(
        self, words: TokenizedTexts, passages: Passages
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield (cosine, doc, item, start) for exact character-level matches of short items."""
        if not len(self.spellings.keys):
            return
        text_bytes, word_bounds = words.joined()
        for match_positions, source_positions in self.spellings.find(
            text_bytes, word_bounds[words.bounds]
        ):
            first_words = (
                np.searchsorted(word_bounds, match_positions, side="right") - 1
            )
            docs = words.text_of(first_words)
            items = (
                np.searchsorted(self.letter_bounds, source_positions, side="right") - 1
            )
            starts = first_words - words.bounds[docs]
            terms = passages.terms[passages.holding(docs, starts)]
            cosines = self._cosines(
                terms, self.all_passages.terms[self.all_passages.holding(items, 0)]
            )
            yield from zip(
                cosines.tolist(), docs.tolist(), items.tolist(), starts.tolist()
            )

    def _mentioned(
        self, words: TokenizedTexts, passages: Passages
    ) -> Iterator[tuple[float, int, int, int]]:
        """Yield (cosine, doc, item, start) for exact word-level matches of items too short for the other searches."""
        for match_positions, source_positions in self.tiny_items.find(
            words.hashes, words.bounds
        ):
            docs = words.text_of(match_positions)
            items = self.words.text_of(source_positions)
            starts = match_positions - words.bounds[docs]
            terms = passages.terms[passages.holding(docs, starts)]
            cosines = self._cosines(
                terms, self.all_passages.terms[self.all_passages.holding(items, 0)]
            )
            yield from zip(
                cosines.tolist(), docs.tolist(), items.tolist(), starts.tolist()
            )

    def _is_long_with_answer(self, item: int) -> bool:
        num_words = len(_get_word_hashes(self.words, item)) + len(
            _get_word_hashes(self.answers, item)
        )
        text_bytes = np.frombuffer(
            _concat_word_bytes(self.words, item)
            + _concat_word_bytes(self.answers, item),
            np.uint8,
        )
        return (
            num_words >= self.rule.least_words
            or _weighted_letter_count(text_bytes) >= self.rule.least_letters
        )

    def _spells_answer(
        self, item: int, words: TokenizedTexts, doc: int, start: int
    ) -> bool:
        """Check for the answer's characters near a full item match. True without an answer: the trailing words match."""
        end = (
            start
            + len(_get_word_hashes(self.words, item))
            + PASSAGE_WORDS
            + len(_get_word_hashes(self.answers, item))
        )
        return _concat_word_bytes(self.answers, item) in _concat_word_bytes(
            words, doc, slice(max(start - PASSAGE_WORDS, 0), end)
        )

    def _candidates(
        self, passages: Passages, points: np.ndarray
    ) -> Iterator[tuple[float, int, int]]:
        """Yield passage pairs that meet the similarity threshold in the latent space and then as TF-IDF vectors."""
        batch_size = max(1, _SCORE_BATCH_SIZE // max(len(self.least_cosines), 1))
        for start in range(0, len(passages.terms), batch_size):
            candidate_pairs = np.flatnonzero(
                points[start : start + batch_size] @ self.probes >= 1
            )
            for pair_start in range(0, len(candidate_pairs), _PAIR_BATCH_SIZE):
                rows, columns = np.divmod(
                    candidate_pairs[pair_start : pair_start + _PAIR_BATCH_SIZE],
                    len(self.least_cosines),
                )
                cosines = self._cosines(
                    passages.terms[start + rows], self.passages.terms[columns]
                )
                is_similar = cosines >= self.least_cosines[columns]
                yield from zip(
                    cosines[is_similar].tolist(),
                    (start + rows[is_similar]).tolist(),
                    columns[is_similar].tolist(),
                )

    def _cosines(self, doc_terms: np.ndarray, item_terms: np.ndarray) -> np.ndarray:
        """Return the TF-IDF cosine similarity of each document passage with its paired benchmark passage."""
        merged_terms = np.sort(np.hstack([doc_terms, item_terms]))
        dot_products = (
            self.space.idf.take(merged_terms[:, 1:]) ** 2
            * (merged_terms[:, 1:] == merged_terms[:, :-1])
        ).sum(axis=1)
        return np.minimum(
            dot_products
            / self.space.lengths(doc_terms)
            / self.space.lengths(item_terms),
            1,
        )

    def _compare(
        self, item: int, doc_hashes: np.ndarray, start: int
    ) -> tuple[float, bool, bool]:
        """Compare an item with the document's words around `start` and return (overlap, has_answer, is_leak)."""
        item_hashes = _get_word_hashes(self.words, item)
        answer_hashes = _get_word_hashes(self.answers, item)
        answer_hashes = (
            answer_hashes
            if len(answer_hashes)
            else item_hashes[-self.rule.closing_words :]
        )
        margin = PASSAGE_WORDS + len(item_hashes) // 4
        region_start = max(start - margin, 0)
        region_end = max(start + len(item_hashes) + margin, 0)
        weights = self.space.idf[hashes_to_term_ids(item_hashes)].astype(np.float64)
        overlap = round(
            weighted_lcs(item_hashes, weights, doc_hashes[region_start:region_end])
            / weights.sum(),
            9,
        )
        has_answer = (
            answer_hashes.tobytes()
            in doc_hashes[region_start : region_end + len(answer_hashes)].tobytes()
        )
        has_ngram_match = np.isin(
            *(
                hash_ngrams(hashes, self.rule.quoted_words)
                for hashes in (item_hashes, doc_hashes[region_start:region_end])
            )
        ).any()
        min_overlap = self.rule.overlap_with_answer if has_answer else self.rule.overlap
        return overlap, has_answer, has_ngram_match or overlap >= min_overlap


def _get_word_hashes(words: TokenizedTexts, text: int) -> np.ndarray:
    return words.hashes[words.bounds[text] : words.bounds[text + 1]]


def _concat_word_bytes(
    words: TokenizedTexts, text: int, word_slice: slice = slice(None)
) -> bytes:
    word_indices = range(words.bounds[text], words.bounds[text + 1])[word_slice]
    return b"".join(
        words.data[words.starts[idx] : words.ends[idx]] for idx in word_indices
    )


def _weighted_letter_count(text_bytes: np.ndarray) -> int:
    return sum(
        3 if east_asian_width(char) == "W" else 1
        for char in text_bytes.tobytes().decode()
    )
