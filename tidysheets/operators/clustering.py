"""K-means with the quality of many restarts at the cost of a single fit.

A single k-means fit often converges to a poor local optimum, and each restart repeats every pass over the data.
Instead, the data is summarized once as a few dozen weighted centroids, and the restarts run on those. The best
result is then refined on the full dataset with Lloyd iterations until convergence.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tidysheets.functions.text import array_of
from tidysheets.operators.combining import aggregate

FINE_CLUSTERS_PER_CLUSTER = 16
FINE_PASSES = 4
NUM_RESTARTS = 40

# A fit has converged when an iteration reduces the sum of squared distances by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-5


def assign_clusters(df: DataFrame, vector_col: str, k: int, seed: int = 0) -> DataFrame:
    """Add `cluster` (0 to `k - 1`) and the `distance` to that cluster's centroid. Scans `df` multiple times."""
    (has_distinct_vectors,) = df.selectExpr(
        f"min({vector_col}) < max({vector_col})"
    ).first()
    if not has_distinct_vectors:
        return df.selectExpr("*", "0 AS cluster", "0D AS distance")
    fine_kmeans = KMeans(
        k=k * FINE_CLUSTERS_PER_CLUSTER, maxIter=FINE_PASSES, seed=seed
    )
    fine_model = fine_kmeans.fit(
        df.select(array_to_vector(df[vector_col]).alias("features"))
    )
    fine_centroids = np.array(fine_model.clusterCenters())
    centroids = fit_best_centroids(
        fine_centroids,
        np.array(fine_model.summary.clusterSizes[: len(fine_centroids)]),
        k,
        seed,
    )

    mean_expr = array_of(
        f"avg({vector_col}[{dim}])" for dim in range(centroids.shape[1])
    )
    cost = math.inf
    while True:
        squared_distances = array_of(
            _squared_distance(vector_col, centroid) for centroid in centroids
        )
        assigned = df.selectExpr("*", f"{squared_distances} AS _squares").selectExpr(
            "*",
            "CAST(array_position(_squares, array_min(_squares)) AS INT) - 1 AS cluster",
        )
        cluster_stats = aggregate(
            assigned,
            ["cluster"],
            f"{mean_expr} AS mean",
            "sum(array_min(_squares)) AS cost",
        ).collect()
        prev_cost = cost
        cost = sum(cluster.cost for cluster in cluster_stats)
        if cost >= prev_cost * (1 - CONVERGENCE_TOLERANCE):
            break
        for cluster in cluster_stats:
            centroids[cluster.cluster] = cluster.mean
    when_clauses = " ".join(
        f"WHEN {cluster} THEN {_squared_distance(vector_col, centroid)}"
        for cluster, centroid, _ in cluster_stats
    )
    return assigned.selectExpr(
        *df.columns, "cluster", f"sqrt(CASE cluster {when_clauses} END) AS distance"
    )


def fit_best_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> np.ndarray:
    """Run k-means++ several times on a small set of weighted points and return the lowest-cost centroids."""
    points, weights = points[weights > 0], weights[weights > 0]
    rng = np.random.default_rng(seed)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def fit() -> np.ndarray:
        centroids, sampling_weights = points[:0], weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=sampling_weights / sampling_weights.sum()
                        )
                    ],
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        cost = math.inf
        while (
            (
                membership := (
                    squared_distances(centroids).argmin(axis=1)
                    == np.arange(len(centroids))[:, None]
                )
                * weights
            )
            .any(1)
            .all()
        ):
            centroids = membership @ points / membership.sum(axis=1, keepdims=True)
            prev_cost = cost
            cost = weights @ squared_distances(centroids).min(axis=1)
            if cost >= prev_cost * (1 - CONVERGENCE_TOLERANCE):
                break
        return centroids

    return min(
        (fit() for _ in range(NUM_RESTARTS)),
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=1),
    )


def _squared_distance(vector_col: str, centroid: Sequence[float]) -> str:
    differences = f"zip_with({vector_col}, {array_of(f'{float(value)!r}D' for value in centroid)}, (x, y) -> x - y)"
    return f"aggregate({differences}, 0D, (total, difference) -> total + difference * difference)"
