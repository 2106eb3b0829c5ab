"""Cluster items by seasonal profile, using k-means on the 24 seasonal factors.

A single k-means run often converges to a poor local optimum, and each restart would scan all items. Instead, MLlib
splits the items into a few dozen microclusters, only their centroids are merged in memory (Ward, 1963), and Lloyd
iterations over all items refine the result.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shelfcast.functions.dates import SEASONS_PER_YEAR
from shelfcast.storage.scratch import checkpoint

NUM_CLUSTERS = 8
MICROCLUSTERS_PER_CLUSTER = 8
# Iteration stops once at most this fraction of items is closer to another cluster's mean than to its own.
CONVERGENCE_TOLERANCE = 0.01


def build_season_profiles(factors: DataFrame) -> DataFrame:
    """Collect each item's factors into a `profile` array ordered by season, dropping items with missing factors."""
    return (
        factors.where("factor IS NOT NULL")
        .groupBy("item_id")
        .agg(
            F.expr("sort_array(collect_list(struct(season, factor))).factor AS profile")
        )
        .where(F.size("profile") == SEASONS_PER_YEAR)
    )


def cluster_profiles(
    profiles: DataFrame, clusters: int = NUM_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Return each item's `cluster_no` and distance to the cluster mean, and each cluster's mean factors.

    Clusters are never empty, so fewer than `clusters` are returned if there are too few distinct profiles.
    """
    # Round the profiles so that those differing only by floating-point error are assigned to the same cluster.
    items = checkpoint(
        profiles.withColumn(
            "shape", F.expr("transform(profile, factor -> rint(factor * 1e11) / 1e11)")
        )
    )
    centroids, means = (
        ([], [])
        if items.isEmpty()
        else _run_kmeans(items, _initialize_centroids(items, clusters), clusters)
    )
    assignments = items.withColumn("cluster_no", _nearest_centroid(centroids))
    distance = F.sqrt(
        _squared_distance(F.col("profile"), _matrix_literal(means)[F.col("cluster_no")])
    )
    mean_factors = (
        assignments.select(
            "cluster_no", F.posexplode("profile").alias("index", "factor")
        )
        .groupBy("cluster_no", F.expr("index + 1 AS season"))
        .agg(F.avg("factor").alias("factor"))
    )
    return (
        assignments.select("item_id", "cluster_no", distance.alias("distance")),
        mean_factors,
    )


def _initialize_centroids(items: DataFrame, clusters: int) -> list[list[float]]:
    """Compute initial centroids by fitting microclusters and merging them pairwise with Ward linkage."""
    vectors = items.select(array_to_vector(F.col("shape")).alias("features"))
    # Unlike the default solver, the row solver handles having fewer than k distinct profiles.
    model = KMeans(
        k=clusters * MICROCLUSTERS_PER_CLUSTER, maxIter=2, seed=1, solver="row"
    ).fit(vectors)
    microclusters = [
        (size, centroid)
        for size, centroid in zip(model.summary.clusterSizes, model.clusterCenters())
        if size
    ]
    sizes, centroids = (np.array(values, dtype=float) for values in zip(*microclusters))
    while len(sizes) > clusters:
        squared_distances = ((centroids[:, None] - centroids[None]) ** 2).sum(axis=2)
        merge_costs = (
            squared_distances * np.outer(sizes, sizes) / np.add.outer(sizes, sizes)
        )
        np.fill_diagonal(merge_costs, np.inf)
        keep_idx, drop_idx = np.unravel_index(merge_costs.argmin(), merge_costs.shape)
        centroids[keep_idx] = np.average(
            centroids[[keep_idx, drop_idx]], axis=0, weights=sizes[[keep_idx, drop_idx]]
        )
        sizes[keep_idx] += sizes[drop_idx]
        sizes = np.delete(sizes, drop_idx)
        centroids = np.delete(centroids, drop_idx, axis=0)
    return centroids.tolist()


def _run_kmeans(items: DataFrame, centroids: list, clusters: int) -> tuple[list, list]:
    """Run Lloyd's algorithm to convergence. Return the centroids that define the final clusters, and those clusters' means."""
    prev_centroids, seen_states = None, []
    while (prev_centroids, centroids) not in seen_states:
        seen_states.append((prev_centroids, centroids))
        cluster_stats = _summarize_clusters(items, centroids, prev_centroids)
        means = [stats.mean for stats in cluster_stats]
        farthest_points = [stats.farthest for stats in cluster_stats if stats.is_mixed]
        if len(cluster_stats) < clusters and farthest_points:
            # Too few non-empty clusters: seed a new one with the item farthest from its centroid.
            prev_centroids, centroids = None, [*means, max(farthest_points).shape]
        elif sum(stats.moved for stats in cluster_stats) <= CONVERGENCE_TOLERANCE * sum(
            stats.size for stats in cluster_stats
        ):
            return prev_centroids, centroids
        else:
            prev_centroids, centroids = [
                centroids[stats.cluster_no] for stats in cluster_stats
            ], means
    raise RuntimeError("the season clusters go round in circles instead of settling")


def _summarize_clusters(
    items: DataFrame, centroids: list, prev_centroids: list | None
) -> list[Row]:
    """Collect statistics per non-empty cluster, in cluster order. `moved` counts items reassigned since `prev_centroids`."""
    is_reassigned = (
        F.lit(True)
        if prev_centroids is None
        else F.col("cluster_no") != _nearest_centroid(prev_centroids)
    )
    squared_distance = _squared_distance(
        F.col("shape"), _matrix_literal(centroids)[F.col("cluster_no")]
    )
    summary = (
        items.withColumn("cluster_no", _nearest_centroid(centroids))
        .groupBy("cluster_no")
        .agg(
            F.count("*").alias("size"),
            F.count_if(is_reassigned).alias("moved"),
            F.expr(
                f"array({', '.join(f'avg(profile[{index}])' for index in range(SEASONS_PER_YEAR))}) AS mean"
            ),
            F.max(F.struct(squared_distance.alias("gap"), "shape")).alias("farthest"),
            F.expr("min(shape) != max(shape) AS is_mixed"),
        )
    )
    return sorted(summary.collect())


def _matrix_literal(matrix: list[list[float]]) -> Column:
    rows_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in row)})" for row in matrix
    )
    return F.expr(f"CAST(array({rows_sql}) AS array<array<double>>)")


def _squared_distance(left: Column, right: Column) -> Column:
    return F.aggregate(
        F.zip_with(left, right, lambda x, y: x - y),
        F.lit(0.0),
        lambda acc, diff: acc + diff * diff,
    )


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            _squared_distance(F.col("shape"), centroid).alias("gap"),
            index.alias("number"),
        )

    return F.array_min(F.transform(_matrix_literal(centroids), build_candidate))[
        "number"
    ]
