"""Near-duplicate detection with HyperMinHash.

1. Sketch every document in one pass. Documents with identical shingle sets are collapsed into one node.
2. Assign nodes that match on a whole band of compressed registers to the same LSH bucket.
3. Within each bucket, group candidate nodes into clusters using the collision-corrected similarity estimate.
4. Re-read only the candidates' texts, verify edges on their full shingle sets and compute connected components.

Buckets and clusters of any size are compared in bounded tiles, so there is no size cap and no pair list is
materialised. A cluster of pages that only share a template is first split by rarest shingles, which loses no edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    lengths_to_offsets,
    opens_run,
    offsets_to_segment_ids,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from shelfcast.llm.components import Materializer
from shelfcast.llm.group_links import connect_within_groups
from shelfcast.llm.hyperminhash import (
    NUM_BUCKETS,
    band_keys,
    choose_band_width,
    may_reach_threshold,
    build_sketches,
)
from shelfcast.llm.prefix_filter import split_by_rarest_shingles
from shelfcast.llm.tasks import (
    map_texts,
    bloom_prefilter,
    text_column,
    temp_column_name,
)
from shelfcast.llm.words import tokenize_whitespace, hash_ngrams
from shelfcast.storage.scratch import materialize_lookup, working_tables

# Documents per block. Blocks hold fewer when documents have more than `_TYPICAL_SHINGLE_COUNT` shingles each.
BLOCK_DOCS = 256
_TYPICAL_SHINGLE_COUNT = 2048
_MATRIX_COLUMNS = 8192
_BANDING_BATCH_SIZE = 2048


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
    block_docs: int = BLOCK_DOCS,
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least `threshold`.

    Texts are tokenised on ASCII whitespace, with A to Z lower-cased. Each document is represented by its distinct
    64-bit shingle hashes; a text shorter than `shingle_words` words is one shingle. Returns, for every row, `doc_id`,
    `n_shingles`, `component_id` (the smallest ID in its component) and `kept` (whether the row has that ID).

    Null or blank texts have no shingles and no edges. Rows with a null ID have no edges, get a null component and are
    not kept. Rows that share an ID are each compared on their own text. Other columns are ignored, and empty input
    gives an empty result. Texts are never split, and need tens of bytes of task memory per input byte.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold lies above 0 and at most at 1"
        )
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), text_column(text).alias("text")
    )
    with working_tables(docs.sparkSession) as store:
        sketches = store(_sketch_texts(texts, shingle_words))
        is_eligible = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        nodes = store(
            sketches.where(is_eligible)
            .groupBy("digest", "n_shingles", "sketch")
            .agg(F.min("doc_id").alias("doc_id"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        clusters = _find_candidate_clusters(nodes, threshold, block_docs, store)
        components = _verify_candidates(
            clusters, nodes, texts, shingle_words, threshold, block_docs, store
        )

        linked = store(nodes.select("node", "doc_id").join(components, "node"))
        labeled = linked.join(
            linked.groupBy("component").agg(F.min("doc_id").alias("first_id")),
            "component",
        )
        canonical_ids = nodes.join(
            labeled.select("node", "first_id"), "node", "left"
        ).select("digest", F.coalesce("first_id", "doc_id").alias("first_id"))
        component_id = F.when(is_eligible, F.col("first_id")).otherwise(F.col("doc_id"))
        return materialize_lookup(
            sketches.join(canonical_ids, "digest", "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                F.coalesce(component_id == F.col("doc_id"), F.lit(False)).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the documents that `find_near_duplicates` marks as kept, with all their columns.

    Rows with a null ID are dropped. Rows with the same ID and text are deduplicated.
    """
    components = find_near_duplicates(docs, shingle_words, threshold, doc_id, text)
    join_key = temp_column_name()
    by_id = components.groupBy(F.col("doc_id").alias(join_key))
    join_condition = F.col(doc_id) == F.col(join_key)
    id_stats = by_id.agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
    # Most IDs are kept and have one row. Join only on the others, so the texts rarely need a shuffle.
    flagged_ids = materialize_lookup(id_stats.where("NOT kept OR rows > 1"))
    unique_id_docs = docs.dropna(subset=doc_id).join(
        flagged_ids.select(join_key), join_condition, "left_anti"
    )
    repeated_id_docs = docs.join(
        materialize_lookup(flagged_ids.where("kept").select(join_key)),
        join_condition,
        "left_semi",
    )
    return unique_id_docs.union(repeated_id_docs.dropDuplicates([doc_id, text]))


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as flat values and offsets."""
    words = tokenize_whitespace(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    offsets = lengths_to_offsets(counts)
    shingles = np.empty(offsets[-1], np.uint64)
    for width in np.unique(widths[widths > 0]):
        text_indices = np.flatnonzero(widths == width)
        hashes = hash_ngrams(
            words.hashes[
                concat_ranges(words.bounds[text_indices], words.counts[text_indices])
            ],
            width,
        )
        starts = concat_ranges(
            lengths_to_offsets(words.counts[text_indices])[:-1], counts[text_indices]
        )
        shingles[concat_ranges(offsets[text_indices], counts[text_indices])] = hashes[
            starts
        ]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        opens_run(shingles) | opens_run(offsets_to_segment_ids(offsets))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _hash_shingle_sets(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(offsets.tolist())
    ]


def _sketch_texts(texts: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> tuple:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        registers = pack_binary(
            build_sketches(shingles, offsets).ravel(),
            np.arange(len(offsets)) * NUM_BUCKETS,
        )
        return (
            batch["doc_id"],
            np.diff(offsets),
            _hash_shingle_sets(shingles, offsets),
            registers,
        )

    return map_texts(
        texts,
        sketch_batch,
        "doc_id long, n_shingles long, digest binary, sketch binary",
    )


def _unpack_registers(batch: pa.RecordBatch) -> np.ndarray:
    return unpack_binary(batch["sketch"], np.uint16)[0].reshape(-1, NUM_BUCKETS)


def _find_candidate_clusters(
    nodes: DataFrame, threshold: float, block_docs: int, store: Materializer
) -> DataFrame:
    band_width = choose_band_width(threshold)

    def explode_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BANDING_BATCH_SIZE):
                chunk = batch.slice(start, _BANDING_BATCH_SIZE)
                keys = band_keys(_unpack_registers(chunk), band_width)
                yield pa.record_batch(
                    {
                        "group": keys.ravel(),
                        "node": chunk["node"].to_numpy().repeat(keys.shape[1]),
                    }
                )

    def may_be_similar(
        tile: pa.RecordBatch, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        registers = _unpack_registers(tile)
        sizes = tile["n_shingles"].to_numpy()
        return may_reach_threshold(
            threshold, registers[rows], sizes[rows], registers[columns], sizes[columns]
        )

    bands = nodes.select("node", "sketch").mapInArrow(
        explode_bands, "group long, node long"
    )
    buckets = (
        bands.groupBy("group")
        .agg(F.min("node").alias("leader"), F.count("*").alias("size"))
        .where("size > 1")
    )
    members = store(bands.join(buckets.drop("size"), "group")).withColumn(
        "weight", F.lit(1 / block_docs)
    )
    sketches = bloom_prefilter(
        nodes.select("node", "n_shingles", "sketch"), members, "node"
    )
    return connect_within_groups(members, store(sketches), may_be_similar, store)


def _verify_candidates(
    clusters: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    block_docs: int,
    store: Materializer,
) -> DataFrame:
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)

    def shingle_batch(batch: pa.RecordBatch) -> tuple:
        shingles, offsets = build_shingle_sets(batch["text"], shingle_words)
        # Rows can share an ID, so keep only the text whose digest matches the node's.
        digest_matches = pc.equal(
            batch["digest"], pa.array(_hash_shingle_sets(shingles, offsets))
        )
        return batch["node"].filter(digest_matches), pack_binary(
            shingles, offsets
        ).filter(digest_matches)

    def is_similar(
        tile: pa.RecordBatch, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        shingles, offsets = unpack_binary(tile["shingles"], np.uint64)
        sizes = np.diff(offsets)
        overlap = _intersection_sizes(shingles, offsets, rows, columns)
        return min_jaccard.denominator * overlap >= min_jaccard.numerator * (
            np.add.outer(sizes[rows], sizes[columns]) - overlap
        )

    weight = (
        F.greatest(F.col("n_shingles") / _TYPICAL_SHINGLE_COUNT, F.lit(1.0))
        / block_docs
    )
    members = store(
        nodes.drop("sketch")
        .join(clusters.withColumnRenamed("component", "group"), "node")
        .withColumns({"leader": F.col("group"), "weight": weight})
    )
    candidate_texts = store(bloom_prefilter(texts, members, "doc_id")).join(
        members.select("doc_id", "digest", "node"), "doc_id"
    )
    shingle_sets = store(
        map_texts(candidate_texts, shingle_batch, "node long, shingles binary")
    )
    split_fn = partial(
        split_by_rarest_shingles, sets=shingle_sets, least=min_jaccard, store=store
    )
    return connect_within_groups(
        members.select("group", "leader", "node", "weight"),
        shingle_sets,
        is_similar,
        store,
        split_fn,
    )


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Count shingles shared by pairs of different sets, by multiplying incidence matrices of the repeated shingles."""
    order = np.argsort(shingles)
    is_run_start = opens_run(shingles[order])
    is_repeated = ~(is_run_start & np.roll(is_run_start, -1))
    set_ids = offsets_to_segment_ids(offsets)[order[is_repeated]]
    shingle_ids = np.cumsum(is_run_start[is_repeated]) - 1
    num_repeated = np.count_nonzero(is_run_start[is_repeated])
    overlap = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, num_repeated, _MATRIX_COLUMNS):
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + _MATRIX_COLUMNS]))
        incidence = np.zeros(
            (len(offsets) - 1, min(_MATRIX_COLUMNS, num_repeated - start)), np.float32
        )
        incidence[set_ids[chunk], shingle_ids[chunk] - start] = 1
        overlap += (incidence[rows] @ incidence[columns].T).astype(np.int64)
    return overlap
