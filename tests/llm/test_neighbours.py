"""Tests for approximate nearest neighbour search against brute-force search."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfcast.llm import queries
from shelfcast.llm.hilbert import hilbert_keys
from shelfcast.llm.neighbours import search_neighbours


def table(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<float>")


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize(
    "spread, length_spread, widest_reach", [(0.15, 0.0, 1), (100.0, 0.3, 20)]
)
def test_narrow_windows_reach_90_percent_recall(
    spark, spread, length_spread, widest_reach
):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(100, 32))[
        rng.integers(100, size=6000)
    ] + spread * rng.normal(size=(6000, 32))
    scale_factors = rng.lognormal(0, length_spread, (6000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors = (vectors * scale_factors).astype(np.float32).astype(float)
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    result = search_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 20 = 0"),
        sample_queries=60,
        cell_rows=32,
    )
    assert result.scored_pairs <= 300 * 16 * (2 * widest_reach + 1) * 32

    neighbours = result.neighbours.toPandas().sort_values(["query_id", "rank"])
    assert neighbours["rank"].tolist() == list(range(1, 21)) * 300
    dot_products = (vectors[neighbours.query_id] * vectors[neighbours.vec_id]).sum(
        axis=1
    )
    assert neighbours.score.to_numpy() == pytest.approx(dot_products, abs=1e-12)
    assert (np.diff(neighbours.score.to_numpy().reshape(300, 20)) <= 0).all()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(300), np.arange(0, 6000, 20)] = -np.inf
    neighbour_ids = neighbours.vec_id.to_numpy().reshape(300, 20)
    hits = [
        len({*exact_ids} & {*ids})
        for exact_ids, ids in zip(np.argsort(-scores)[:, :20], neighbour_ids)
    ]
    assert np.mean(hits) / 20 >= 0.9


@pytest.mark.parametrize("spread, share_of_all_pairs", [(0.3, 0.1), (100.0, 1.0)])
def test_job_meets_recall_target_with_fewer_pairs_than_brute_force(
    spark, tmp_path, spread, share_of_all_pairs
):
    rng = np.random.default_rng(6)
    num_vectors = 20_000
    vectors = rng.normal(size=(200, 32))[
        rng.integers(200, size=num_vectors)
    ] + spread * rng.normal(size=(num_vectors, 32))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    pq.write_table(
        pa.table({"vec_id": np.arange(num_vectors), "embedding": list(vectors)}),
        tmp_path / "embeddings.parquet",
    )
    embeddings_df = queries.read_table(spark, tmp_path, "embeddings")
    result = search_neighbours(embeddings_df, embeddings_df.where("vec_id % 20 = 0"))
    assert result.windows.curves > 1
    assert result.scored_pairs < share_of_all_pairs * 1000 * num_vectors
    assert result.scored_pairs == pytest.approx(
        1000 * result.windows.pairs_per_query, rel=0.05
    )

    neighbours = sorted(queries.nearest_neighbours(spark, tmp_path).collect())
    assert neighbours == sorted(result.neighbours.collect())
    scores = vectors[::20] @ vectors.T
    scores[np.arange(1000), np.arange(0, num_vectors, 20)] = -np.inf
    exact_pairs = {
        (20 * query_index, vec_id)
        for query_index, ids in enumerate(np.argpartition(-scores, 20)[:, :20])
        for vec_id in ids
    }
    assert len(
        exact_pairs & {(row.query_id, row.vec_id) for row in neighbours}
    ) >= 0.9 * len(exact_pairs)


def test_ties_between_identical_vectors_are_broken_by_smallest_id(spark):
    vectors = np.random.default_rng(5).normal(size=(900, 8))
    vectors[::3] = 5
    embeddings_df = table(spark, enumerate(vectors.tolist()))
    neighbours = search_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 3 = 0"), k=2, cell_rows=16
    ).neighbours
    ids_by_query = {
        query_id: [vec_id for vec_id in (0, 3, 6) if vec_id != query_id][:2]
        for query_id in range(0, 900, 3)
    }
    expected = [
        (query_id, rank, vec_id, 200)
        for query_id, ids in ids_by_query.items()
        for rank, vec_id in enumerate(ids, 1)
    ]
    assert sorted(neighbours.collect()) == expected


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (10, [1.0, 2.0]),
        (10, [1.0, 2.0]),
        (11, [-3.0]),
        (11, [4.0, 4.0]),
        (12, [0.0, 1.0, 7.0]),
    ]
    embeddings_df = table(
        spark, [*enumerate(invalid_vectors), (None, [9.0, 9.0]), *valid_rows]
    ).selectExpr("*", "1 AS id", "2 AS score")
    neighbours = search_neighbours(
        embeddings_df, embeddings_df.where("vec_id <= 10")
    ).neighbours
    assert sorted(neighbours.collect()) == [(10, 1, 12, 2.0), (10, 2, 11, -3.0)]


def test_single_vector_has_no_neighbours(spark):
    embeddings_df = table(spark, [(0, [1.0])])
    assert search_neighbours(embeddings_df, embeddings_df).neighbours.isEmpty()
