"""Approximate maximum inner product search using shifted Hilbert curves.

Each curve applies a random projection and grid shift, then sorts the vectors by Hilbert key. Spark range-partitions
the keys to number the rows along each curve and split it into equal-sized cells. A query probes the cells around its
own key and is scored against their original vectors. The top matches from all of its windows are then merged.

The number of curves and the window width depend on the data, so they are tuned on a bounded sample of queries whose
exact neighbours are found by brute force. Of the configurations that reach the target recall on that sample, the
search uses the one that scores the fewest pairs.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.arrays import (
    to_list_array,
    opens_run,
    concat_ranges,
    find_run_offsets,
)
from shelfcast.llm.components import Materializer
from shelfcast.llm.hilbert import hilbert_keys
from shelfcast.llm.tasks import first_n_per_group, map_groups, aggregate_array_sum
from shelfcast.session import create_empty_df
from shelfcast.storage.scratch import materialize_lookup, working_tables

CURVE_DIMENSIONS = 20
CURVE_BITS = 3
CELL_ROWS = 32
# Grids are shifted by up to this many standard deviations of the projected values.
_SHIFT = 0.25
_BLOCK_ROWS = 4096
# Limits on the size of a tile and of each score matrix computed within it.
_MAX_SEGMENT_ROWS = 1 << 14
_SCORE_BATCH_SIZE = 1 << 20
# A wide window has about this many segments on each side, so a query is sent to only a few tiles per curve.
_SEGMENTS_PER_SIDE = 4
# A segment is not replicated for fewer queries than this.
_MIN_QUERIES_PER_TILE = 256
# Each curve adds a shuffle of every vector, so prefer fewer curves if their pair count is within this factor.
_COST_TOLERANCE_FACTOR = 1.1
# The sample only estimates recall over all queries, so it must exceed the target by this many standard errors.
_STANDARD_ERRORS = 2
_MATCHES_SCHEMA = "query_id long, ids array<long>, scores array<double>"
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class SearchWindows:
    """Search window settings: a query probes its own segment and `reach` on each side, on the first `curves` curves.

    A segment has `stretch_rows` rows. `recall` and `pairs_per_query` are measured on the sampled queries.
    """

    curves: int
    stretch_rows: int
    reach: int
    recall: float
    pairs_per_query: float


@dataclass(frozen=True)
class SearchResult:
    """The neighbours found, the search windows used, and the total number of pairs scored."""

    neighbours: DataFrame
    windows: SearchWindows | None
    scored_pairs: int


def search_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    curves: int = 16,
    recall: float = 0.92,
    sample_queries: int = 256,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    cell_rows: int = CELL_ROWS,
    seed: int = 0,
) -> SearchResult:
    """Find each query's top `k` vectors by inner product (or all, if there are fewer), excluding its own id.

    The neighbours have columns `query_id`, `rank` (1-based; ties go to the smaller id), `vec_id` and `score`, computed
    in double precision from the original vectors. Every row is indexed; `sample_queries` only limits the tuning sample.
    Up to `curves` curves are searched, with windows sized to reach the target `recall`.

    A row is dropped if its id is null, or if its vector is null, zero, or contains a null or non-finite value.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first. Other columns
    are ignored. The result is empty if there are no vectors or no queries.
    """
    if min(k, curves) < 1 or not 0 <= recall <= 1:
        raise ValueError(
            "k and curves must be positive, and recall a share from 0 to 1"
        )
    # Every window contains a full cell, so this guarantees enough candidates for each query.
    cell_rows = max(cell_rows, k + 1)
    with working_tables(vectors.sparkSession) as store:
        # Keep at most k + 1 identical vectors: duplicates with higher ids can never be in any query's top k.
        index_df = store(
            first_n_per_group(
                _select_valid_vectors(vectors, vec_id, embedding),
                ["vector"],
                "id",
                k + 1,
            )
        )
        query_df = store(_select_valid_vectors(queries, vec_id, embedding))
        points = index_df.withColumn("is_query", F.lit(False)).union(
            query_df.withColumn("is_query", F.lit(True))
        )
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        n_rows, dimensions, max_norm = index_df.agg(
            F.count("*"), F.max(F.size("vector")), F.max(norm)
        ).first()
        sample = query_df.orderBy(F.xxhash64("id")).limit(sample_queries).toArrow()
        if not n_rows or not len(sample):
            return SearchResult(
                create_empty_df(vectors.sparkSession, _RESULT_SCHEMA), None, 0
            )

        keys = _compute_curve_keys(points, curves, dimensions, max_norm, seed)
        cells = store(_assign_cells(keys, n_rows, cell_rows, store))
        sampled_pairs = _SampledPairs.of(
            _find_exact_neighbours(index_df, sample, dimensions, k), cells, curves
        )
        windows = sampled_pairs.cheapest_windows(n_rows, cell_rows, recall)
        tile_assignments, scored_pairs = _assign_tiles(
            cells, windows, n_rows, cell_rows, store
        )

        def rerank(tile: pa.RecordBatch) -> list:
            is_query = tile["is_query"].to_numpy(zero_copy_only=False)
            tile_queries = tile.filter(is_query)
            candidates = tile.filter(~is_query)
            query_batches = _slice_batches(
                [tile_queries], max(_SCORE_BATCH_SIZE // len(candidates), 1)
            )
            return pa.concat_batches(
                list(_find_best_matches(query_batches, candidates, dimensions, k))
            ).columns

        matches = map_groups(
            tile_assignments.join(points, ["id", "is_query"]),
            "tile",
            rerank,
            _MATCHES_SCHEMA,
        )
        return SearchResult(
            materialize_lookup(_merge(matches, k)), windows, scored_pairs
        )


def _select_valid_vectors(df: DataFrame, id_col: str, embedding_col: str) -> DataFrame:
    df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(embedding_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    df = df.where(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return first_n_per_group(df, ["id"], "vector", 1)


def _to_matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    lengths = batch["vector"].value_lengths().to_numpy()
    matrix = np.zeros((len(batch), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        batch["vector"].flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _compute_curve_keys(
    points: DataFrame, n_curves: int, dimensions: int, max_norm: float, seed: int
) -> DataFrame:
    """Compute the Hilbert key of every indexed row and query on each curve."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(
        size=(n_curves, max(dimensions + 1, CURVE_DIMENSIONS), CURVE_DIMENSIONS)
    )
    directions = np.hstack(np.linalg.qr(directions).Q[:, : dimensions + 1])
    shifts = rng.uniform(-_SHIFT, _SHIFT, n_curves * CURVE_DIMENSIONS)

    def project(batch: pa.RecordBatch) -> np.ndarray:
        """Project vectors after adding a coordinate that puts them on a sphere, where nearest means max inner product."""
        matrix = _to_matrix(batch, dimensions)
        norms = np.linalg.norm(matrix, axis=1)
        scale = np.where(
            batch["is_query"].to_numpy(zero_copy_only=False) & (norms > 0),
            norms,
            max_norm,
        )
        return (
            np.column_stack(
                [matrix / scale[:, None], np.sqrt((1 - (norms / scale) ** 2).clip(0))]
            )
            @ directions
        )

    def add_moments(acc: np.ndarray, batch: pa.RecordBatch) -> None:
        values = project(batch)
        acc += [
            np.full(len(shifts), len(batch)),
            values.sum(axis=0),
            (values**2).sum(axis=0),
        ]

    count, sums, sum_squares = aggregate_array_sum(
        points.where(~F.col("is_query")), add_moments, (3, len(shifts))
    )
    mean = sums / count
    std = np.sqrt((sum_squares / count - mean**2).clip(1e-12))

    def compute_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            # Projections are roughly normal, so this approximate normal CDF fills the grid cells about evenly.
            quantiles = (
                1 + np.tanh(0.85 * ((project(batch) - mean) / std + shifts))
            ) / 2
            grid = np.minimum(quantiles * 2**CURVE_BITS, 2**CURVE_BITS - 1).reshape(
                -1, CURVE_DIMENSIONS
            )
            point_ids = batch.select(["id", "is_query"]).take(
                np.arange(len(batch)).repeat(n_curves)
            )
            curve = np.tile(np.arange(n_curves), len(batch))
            key = hilbert_keys(grid, CURVE_BITS)
            yield point_ids.append_column("curve", pa.array(curve)).append_column(
                "key", pa.array(key)
            )

    return points.mapInArrow(
        compute_keys, "id long, is_query boolean, curve long, key long"
    )


def _assign_cells(
    keys: DataFrame, n_rows: int, cell_rows: int, store: Materializer
) -> DataFrame:
    """Assign every indexed row and query to a cell on each curve. Ids break ties, so a hot key spans many cells."""

    def add_local_positions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        rows_seen = 0
        for batch in batches:
            is_indexed = ~batch["is_query"].to_numpy(zero_copy_only=False)
            rows_before = pa.array(rows_seen + np.cumsum(is_indexed) - is_indexed)
            rows_seen += int(is_indexed.sum())
            yield batch.append_column(
                "part", pa.repeat(partition_id, len(batch))
            ).append_column("before", rows_before)

    sort_cols = ["curve", "key", "id", "is_query"]
    sorted_df = (
        store(keys)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .drop("key")
    )
    sorted_df = store(
        sorted_df.mapInArrow(
            add_local_positions,
            "id long, is_query boolean, curve long, part long, before long",
        )
    )
    row_counts = sorted_df.groupBy("part").agg(
        F.count_if(~F.col("is_query")).alias("rows")
    )
    offsets = row_counts.select(
        "part",
        (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("offset"),
    )
    position = F.col("offset") + F.col("before") - F.col("curve") * n_rows
    cell = F.floor(position / cell_rows).alias("cell")
    return sorted_df.join(store(offsets), "part").select(
        "id", "is_query", "curve", cell
    )


def _find_exact_neighbours(
    index_df: DataFrame, sample: pa.Table, dimensions: int, k: int
) -> DataFrame:
    (queries,) = sample.combine_chunks().to_batches()

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield from _find_best_matches([queries], batch, dimensions, k)

    return _merge(index_df.mapInArrow(scan_partition, _MATCHES_SCHEMA), k)


@dataclass(frozen=True)
class _SampledPairs:
    """One entry per (sampled query, true neighbour) pair: the query's index, and both their cells on each curve."""

    queries: np.ndarray
    homes: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(
        cls, ground_truth: DataFrame, cells: DataFrame, n_curves: int
    ) -> _SampledPairs:
        query_df = cells.where("is_query").selectExpr(
            "id AS query_id", "curve", "cell AS home"
        )
        index_df = cells.where("NOT is_query").selectExpr(
            "id AS vec_id", "curve", "cell"
        )
        # The sample bounds both broadcasts and the result: at most one row per sampled query, neighbour and curve.
        query_cells = query_df.join(
            F.broadcast(ground_truth.select("query_id", "vec_id")), "query_id"
        )
        pairs = index_df.join(F.broadcast(query_cells), ["vec_id", "curve"]).toArrow()
        pairs = pairs.sort_by(
            [(name, "ascending") for name in ("query_id", "vec_id", "curve")]
        )
        ids, query_cells, cells = (
            pairs[name].to_numpy().reshape(-1, n_curves)
            for name in ("query_id", "home", "cell")
        )
        return cls(np.unique(ids[:, 0], return_inverse=True)[1], query_cells, cells)

    def cheapest_windows(
        self, n_rows: int, cell_rows: int, target_recall: float
    ) -> SearchWindows:
        """Choose windows that reach the target recall with near-minimal scored pairs, on two or more curves if available."""
        max_curves = self.homes.shape[1]
        if not len(self.queries):
            return SearchWindows(max_curves, cell_rows, 1, 1.0, max_curves * n_rows)
        options = []
        for n_curves in range(min(2, max_curves), max_curves + 1):
            cells_per_side = self._narrowest(n_curves, 1, target_recall)[0]
            for n_segments in range(_SEGMENTS_PER_SIDE - 1, _SEGMENTS_PER_SIDE + 2):
                segment_cells = min(
                    -(-cells_per_side // n_segments),
                    max(_MAX_SEGMENT_ROWS // cell_rows, 1),
                )
                radius, recall = self._narrowest(n_curves, segment_cells, target_recall)
                centres = self.homes[:, :n_curves] // segment_cells
                segment_rows = segment_cells * cell_rows
                window_rows = (
                    np.minimum((centres + radius + 1) * segment_rows, n_rows)
                    - np.maximum(centres - radius, 0) * segment_rows
                )
                options.append(
                    SearchWindows(
                        n_curves,
                        segment_rows,
                        radius,
                        recall,
                        float(window_rows.sum(axis=1).mean()),
                    )
                )
        max_cost = _COST_TOLERANCE_FACTOR * min(
            option.pairs_per_query for option in options
        )
        eligible = (option for option in options if option.pairs_per_query <= max_cost)
        return min(eligible, key=lambda option: (option.curves, option.pairs_per_query))

    def _narrowest(
        self, n_curves: int, segment_cells: int, target_recall: float
    ) -> tuple[int, float]:
        """Return the smallest window radius, in segments, that reaches the target recall, and the recall achieved."""
        distances = np.abs(
            self.cells[:, :n_curves] // segment_cells
            - self.homes[:, :n_curves] // segment_cells
        ).min(axis=1)

        def meets_target(radius: int) -> bool:
            recalls = np.bincount(self.queries, distances <= radius) / np.bincount(
                self.queries
            )
            return (
                recalls.mean()
                - _STANDARD_ERRORS * recalls.std() / np.sqrt(len(recalls))
                >= target_recall
            )

        radius = max(bisect_left(range(distances.max()), True, key=meets_target), 1)
        return radius, float(np.mean(distances <= radius))


def _assign_tiles(
    cells: DataFrame,
    windows: SearchWindows,
    n_rows: int,
    cell_rows: int,
    store: Materializer,
) -> tuple[DataFrame, int]:
    """Return the tile assignments of indexed rows and queries, and the total number of pairs to score.

    A segment probed by many queries is replicated across as many tiles as needed. Unprobed segments are skipped.
    """
    segment_rows = windows.stretch_rows
    radius = windows.reach
    segment = F.expr(f"cell DIV {segment_rows // cell_rows}")
    window = F.sequence(
        F.greatest(segment - radius, F.lit(0)),
        F.least(segment + radius, F.lit((n_rows - 1) // segment_rows)),
    )
    segments = F.when(F.col("is_query"), window).otherwise(F.array(segment))
    point_segments = cells.where(F.col("curve") < windows.curves).withColumn(
        "stretch", F.explode(segments)
    )
    query_counts = store(
        point_segments.where("is_query")
        .groupBy("curve", "stretch")
        .agg(F.count("*").alias("visitors"))
    )
    n_candidates = F.least(
        n_rows - F.col("stretch") * segment_rows, F.lit(segment_rows)
    )
    (n_pairs,) = query_counts.agg(
        F.sum(F.col("visitors") * n_candidates.cast("decimal(10, 0)"))
    ).first()
    n_replicas = F.ceil(F.col("visitors") / max(segment_rows, _MIN_QUERIES_PER_TILE))
    one_replica = F.array(F.pmod(F.xxhash64("id"), n_replicas))
    all_replicas = F.sequence(F.lit(0), n_replicas - 1)
    replicas = F.when(F.col("is_query"), one_replica).otherwise(all_replicas)
    assignments = point_segments.join(query_counts, ["curve", "stretch"]).withColumn(
        "copy", F.explode(replicas)
    )
    return assignments.select(
        F.xxhash64("curve", "stretch", "copy").alias("tile"), "id", "is_query"
    ), int(n_pairs)


def _slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int = _BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _find_best_matches(
    query_batches: Iterable[pa.RecordBatch],
    candidates: pa.RecordBatch,
    dimensions: int,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Shortlist each query batch with one matrix product, then rescore in a fixed order so that equal vectors tie."""
    candidate_matrix = _to_matrix(candidates, dimensions)
    ids = candidates["id"].to_numpy()
    columns = candidate_matrix.T.copy()
    max_norm = np.linalg.norm(candidate_matrix, axis=1).max()
    kth = max(len(ids) - k, 0)
    for queries in query_batches:
        query_matrix = _to_matrix(queries, dimensions)
        query_ids = queries["id"].to_numpy()
        is_self_match = query_ids[:, None] == ids
        approx_scores = query_matrix @ columns
        approx_scores[is_self_match] = -np.inf
        cutoff = (
            np.partition(approx_scores, kth)[:, kth]
            - 1e-12 * np.linalg.norm(query_matrix, axis=1) * max_norm
        )
        query_idx, candidate_idx = np.divmod(
            np.flatnonzero(~is_self_match & (approx_scores >= cutoff[:, None])),
            len(ids),
        )
        scores = np.zeros(len(query_idx))
        for query_values, candidate_values in zip(query_matrix.T.copy(), columns):
            scores += query_values.take(query_idx) * candidate_values.take(
                candidate_idx
            )
        query_ids, _, match_ids, scores = _top_k_per_query(
            query_ids[query_idx], ids[candidate_idx], scores, k
        )
        offsets = find_run_offsets(query_ids)
        matches = {
            "ids": to_list_array(match_ids, offsets),
            "scores": to_list_array(scores, offsets),
        }
        yield pa.record_batch({"query_id": query_ids[offsets[:-1]], **matches})


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top `k` distinct matches as arrays of query ids, ranks, ids and scores."""
    order = np.lexsort((ids, -scores, query_ids))
    order = order[opens_run(query_ids[order]) | opens_run(ids[order])]
    ranks = concat_ranges(1, np.diff(find_run_offsets(query_ids[order]))).astype(
        np.int32
    )
    top_k = order[ranks <= k]
    return query_ids[top_k], ranks[ranks <= k], ids[top_k], scores[top_k]


def _merge(matches_df: DataFrame, k: int) -> DataFrame:
    """Merge all windows' matches into the top `k` per query, buffering only one query's matches between batches."""

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            query_ids = batch["query_id"].take(batch["ids"].value_parent_indices())
            matches = {
                "query_id": query_ids,
                "vec_id": batch["ids"].flatten(),
                "score": batch["scores"].flatten(),
            }
            columns = [
                np.concatenate([*(rows[name] for rows in pending), values])
                for name, values in matches.items()
            ]
            top_k = pa.record_batch(
                list(_top_k_per_query(*columns, k)),
                ["query_id", "rank", "vec_id", "score"],
            )
            last_query_start = find_run_offsets(top_k["query_id"].to_numpy())[-2]
            pending = [top_k[last_query_start:]]
            yield top_k[:last_query_start]
        yield from pending

    return (
        matches_df.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(merge_partition, _RESULT_SCHEMA)
    )
