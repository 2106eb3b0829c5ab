"""Tests for seasonality, discount models and clustering against hand-computed and brute-force results."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest

from shelfcast.operators import response
from shelfcast.operators.season_clusters import cluster_profiles
from shelfcast.plans import ingest, planning
from shelfcast.storage.workspace import Workspace
from tests.comparison import assert_same_rows, get_expected_rows, values
from tests.tables import day


def test_year_over_year_growth_is_treated_as_drift_not_seasonality(spark, chain):
    qty_by_date = {
        "2021-01-01": 10.0,
        "2021-01-16": 30.0,
        "2022-01-01": 20.0,
        "2022-01-16": 60.0,
    }
    data_dir = chain(
        stores=[{"store_id": 1, "planning_pos": 1}],
        assortment=[{"edition": "current", "store_id": 1, "item_id": 1}],
        past_promos=[
            {"store_id": 1, "item_id": 1, "date_begin": day(d), "qty_mean": qty}
            for d, qty in qty_by_date.items()
        ],
    )
    assert values(planning.year_drift(spark, data_dir), "begin_year", "coef") == [
        (2021, 2),
        (2022, 1),
    ]
    assert values(planning.promo_level(spark, data_dir), "promo_level") == [40]
    factors = dict(
        values(planning.seasonal_factors(spark, data_dir), "season", "factor")
    )
    assert factors == {1: 0.5, 2: 1.5} | dict.fromkeys(range(3, 25))


@pytest.mark.parametrize(
    "job, tables",
    [
        (
            planning.seasonal_factors,
            ["item_master", "last_promo", "promo_level", "promo_level_by_format"],
        ),
        (
            planning.seasonal_factors_by_type,
            ["last_promo_by_type", "promo_level_by_type"],
        ),
        (planning.discount_response, []),
    ],
)
def test_rerun_fully_overwrites_planning_tables(
    spark, small_chain, awkward_chain, out_dir, job, tables
):
    job(spark, small_chain, out_dir)
    job(spark, awkward_chain, out_dir)
    for name in (job.__name__, *tables):
        assert_same_rows(
            Workspace(spark, out_dir).table(name).read(),
            get_expected_rows(awkward_chain, name),
        )


def test_discount_scenarios_use_saved_models(
    spark, awkward_chain, empty_chain, out_dir
):
    planning.discount_response(spark, awkward_chain, out_dir)
    scenarios = planning.discount_scenarios(spark, empty_chain, out_dir)
    assert_same_rows(scenarios, get_expected_rows(awkward_chain, "discount_scenarios"))


def test_store_is_counted_once_per_format_name(spark, awkward_chain):
    formats = (
        ingest.format_workbook_ingest(spark, awkward_chain)
        .toPandas()
        .dropna(subset="base_format")
    )
    assert formats.duplicated(["store_id", "base_format"]).any()
    joined = (
        get_expected_rows(awkward_chain, "promo_level_by_type")
        .to_pandas()
        .merge(formats, on="store_id")
    )
    expected = joined.groupby(["base_format", "item_id"], as_index=False).agg(
        level_count=("promo_level", "size"), promo_level=("promo_level", "mean")
    )
    assert_same_rows(
        planning.promo_level_by_base_format(spark, awkward_chain),
        spark.createDataFrame(expected),
    )


def test_discount_response_skips_single_observation_and_fits_constant_demand_exactly(
    spark,
):
    rows = [
        (1, 9.0, 0.1, 0.01),
        *((2, 4.0, discount, discount**2) for discount in (0.1, 0.2, 0.5)),
    ]
    models = response.discount_response(
        spark.createDataFrame(rows, "item_id long, y double, x1 double, x2 double")
    )
    assert values(models, "item_id", "alpha", "a", "b", "c", "score") == [
        (2, 0.1, 4, 0, 0, 1)
    ]


def test_closed_form_leave_one_out_errors_match_refitting(spark):
    rng = np.random.default_rng(0)
    discount = rng.uniform(0.05, 0.6, 12)
    design = np.column_stack([np.ones(12), discount, discount**2])
    y = 3 + 40 * discount**2 + rng.normal(size=12)

    def compute_loo_error(index: int, alpha: float) -> float:
        x_train = np.delete(design, index, axis=0)
        y_train = np.delete(y, index)
        weights = np.linalg.solve(
            x_train.T @ x_train + np.diag([0, alpha, alpha]), x_train.T @ y_train
        )
        return (y[index] - design[index] @ weights) ** 2

    rows = [(1, *row) for row in np.column_stack([y, design[:, 1:]]).tolist()]
    errors = response.compute_ridge_alpha_errors(
        spark.createDataFrame(rows, "item_id long, y double, x1 double, x2 double")
    )
    expected = {
        tenths: np.mean([compute_loo_error(index, tenths / 10) for index in range(12)])
        for tenths in range(1, 10)
    }
    assert dict(values(errors, "alpha_tenths", "loo_mse")) == pytest.approx(expected)


def check_clusters(vectors: np.ndarray, assignments, num_clusters: int) -> float:
    """Validate the cluster assignments of `vectors` and return the inertia (sum of squared distances to centroids)."""
    labels, distances = map(
        np.array,
        zip(*assignments.orderBy("item_id").select("cluster_no", "distance").collect()),
    )
    assert sorted(set(labels)) == list(
        range(min(num_clusters, len(np.unique(vectors.round(9), axis=0))))
    )
    centroids = np.array(
        [vectors[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    centroid_distances = np.linalg.norm(vectors[:, None] - centroids[None], axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(vectors)), labels], abs=1e-9
    )
    assert np.mean(centroid_distances.min(axis=1) >= distances - 1e-6) >= 0.95
    return float((distances**2).sum())


def brute_force_min_inertia(vectors: np.ndarray, num_clusters: int) -> float:
    """Return the minimum inertia by exhaustively searching all clusterings."""
    if num_clusters == 1 or len(vectors) <= 1:
        return (
            float(((vectors - vectors.mean(axis=0)) ** 2).sum())
            if len(vectors)
            else 0.0
        )
    index_subsets = (
        subset
        for size in range(len(vectors))
        for subset in combinations(range(1, len(vectors)), size)
    )
    return min(
        brute_force_min_inertia(vectors[[0, *subset]], 1)
        + brute_force_min_inertia(
            np.delete(vectors, [0, *subset], axis=0), num_clusters - 1
        )
        for subset in index_subsets
    )


def profiles(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "item_id long, profile array<double>"
    )


def test_clustering_inertia_is_near_optimal(spark):
    vectors = np.random.default_rng(3).lognormal(size=(9, 24))
    assignments, _ = cluster_profiles(profiles(spark, vectors), clusters=3)
    assert check_clusters(vectors, assignments, 3) <= 1.1 * brute_force_min_inertia(
        vectors, 3
    )


def test_clustering_recovers_synthetic_clusters_and_outliers(spark):
    rng = np.random.default_rng(5)
    sizes = [300, 120, 60, 20, 8, 1, 1, 1]
    centroids = np.vstack([rng.lognormal(size=(5, 24)), rng.lognormal(4, size=(3, 24))])
    clusters = [
        centroid + rng.normal(scale=0.05, size=(size, 24))
        for centroid, size in zip(centroids, sizes)
    ]
    assignments, _ = cluster_profiles(profiles(spark, np.vstack(clusters)))
    expected_inertia = sum(brute_force_min_inertia(cluster, 1) for cluster in clusters)
    assert check_clusters(np.vstack(clusters), assignments, 8) == pytest.approx(
        expected_inertia
    )


def test_distinct_profiles_get_separate_clusters_even_when_nearly_identical(spark):
    vectors = np.repeat([[1.0] * 24, [1.000001] * 24, [900.0] * 24], [30, 1, 5], axis=0)
    assignments, _ = cluster_profiles(profiles(spark, vectors))
    assert check_clusters(vectors, assignments, 8) < 1e-9


def test_item_season_clusters_assigns_items_and_saves_centroids(
    spark, sample_chain, out_dir
):
    factors = get_expected_rows(sample_chain, "seasonal_factors").to_pandas()
    item_profiles = factors.pivot(
        index="item_id", columns="season", values="factor"
    ).dropna()
    assignments = planning.item_season_clusters(spark, sample_chain, out_dir)
    assert values(assignments, "item_id") == list(item_profiles.index)
    check_clusters(item_profiles.to_numpy(), assignments, 8)
    saved_profiles = (
        Workspace(spark, out_dir).table("season_cluster_profiles").read().toPandas()
    )
    centroids = item_profiles.groupby(
        dict(values(assignments, "item_id", "cluster_no"))
    ).mean()
    assert np.allclose(
        saved_profiles.pivot(index="cluster_no", columns="season", values="factor"),
        centroids,
        rtol=1e-9,
    )
