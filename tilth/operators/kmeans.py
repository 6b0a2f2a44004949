"""K-means (Lloyd, 1982) for low-dimensional, standardised features.

A single run can converge to a poor local optimum. MLlib's k-means supports neither restarts nor initial centroids, so
each additional run would cost dozens of passes over the data. Here the restarts run on a fixed-size histogram, and
Spark refines the best result on the full dataset, which usually takes two passes.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tilth.functions.numeric import clip
from tilth.operators.raking import ConvergenceError

# The histogram has 49 bins per dimension, on an inverse hyperbolic sine scale. Bins are a quarter of a standard
# deviation wide at the mean and widen outwards, so that outlying clusters stay separate up to 200 standard deviations.
HISTOGRAM_STEP = 0.25
HISTOGRAM_EXTENT = 6.0
MAX_DIMENSIONS = 3
MAX_ITERATIONS = 200


@dataclass(frozen=True)
class Clustering:
    """A k-means result: the expression that assigns each point to a cluster, and the cluster centroids."""

    cluster: Column
    centres: list[list[float]]


def squared_distances(
    feature_cols: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return an array of the point's squared Euclidean distance to each centroid."""

    def distance_sql(centroid: Sequence[float]) -> str:
        diffs = [
            f"(`{name}` - ({float(value)!r}D))"
            for name, value in zip(feature_cols, centroid)
        ]
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.expr(
        f"CAST(array({', '.join(map(distance_sql, centroids))}) AS ARRAY<DOUBLE>)"
    )


def nearest_centre_index(distances: Column) -> Column:
    """Return the zero-based index of the smallest distance."""
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _run_weighted_k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list]:
    """Return the cost and centroids of one weighted run with k-means++ initialisation (Arthur and Vassilvitskii, 2007)."""

    def compute_distances(centroids: Sequence) -> np.ndarray:
        return np.stack(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids, sampling_weights = [], weights
    while len(centroids) < k and sampling_weights.any():
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * compute_distances(centroids).min(axis=0)
    labels = None
    for _ in range(MAX_ITERATIONS):
        previous_labels, labels = labels, compute_distances(centroids).argmin(axis=0)
        if np.array_equal(previous_labels, labels):
            break
        centroids = [
            np.average(points, axis=0, weights=weights * (labels == label))
            for label in np.unique(labels)
        ]
    return float(weights @ compute_distances(centroids).min(axis=0)), [
        centroid.tolist() for centroid in centroids
    ]


def k_means(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    tries: int,
    seed: int,
    tolerance: float = 0.002,
) -> Clustering:
    """Run k-means until the fraction of points closer to another centroid than to their own is at most ``tolerance``.

    The result has ``k`` non-empty clusters, unless there are fewer than ``k`` distinct points.
    """
    if len(feature_cols) > MAX_DIMENSIONS:
        raise ValueError(
            f"the starting histogram is limited to {MAX_DIMENSIONS} dimensions"
        )
    mean = F.array(*map(F.avg, feature_cols)).alias("mean")
    size = F.count("*").alias("size")
    bin_indices = [
        F.rint(
            clip(F.asinh(name), -HISTOGRAM_EXTENT, HISTOGRAM_EXTENT) / HISTOGRAM_STEP
        )
        for name in feature_cols
    ]
    histogram = sorted(df.groupBy(bin_indices).agg(mean, size).collect())
    if not histogram:
        return Clustering(F.lit(0), [])
    bin_means = np.array([row.mean for row in histogram])
    weights = np.array([row.size for row in histogram])
    rng = np.random.default_rng(seed)
    _, centroids = min(
        _run_weighted_k_means(bin_means, weights, k, rng) for _ in range(tries)
    )

    previous_cluster = F.lit(-1)
    for _ in range(MAX_ITERATIONS):
        distances = squared_distances(feature_cols, centroids)
        has_variance = F.array(*map(F.min, feature_cols)) != F.array(
            *map(F.max, feature_cols)
        )
        assigned_df = df.withColumn("_cluster", nearest_centre_index(distances))
        agg_exprs = [
            mean,
            size,
            F.count_if(F.col("_cluster") != previous_cluster).alias("moved"),
            has_variance.alias("varies"),
        ]
        clusters = sorted(assigned_df.groupBy("_cluster").agg(*agg_exprs).collect())
        splittable_ids = [
            cluster[0] for cluster in clusters if cluster.varies and len(clusters) < k
        ]
        num_reassigned = sum(cluster.moved for cluster in clusters)
        num_points = sum(cluster.size for cluster in clusters)
        if (
            len(clusters) == len(centroids)
            and not splittable_ids
            and num_reassigned <= tolerance * num_points
        ):
            return Clustering(previous_cluster, centroids)

        # Cluster IDs stay valid for the next iteration only if no cluster was dropped or added.
        previous_cluster = (
            nearest_centre_index(distances)
            if len(clusters) == len(centroids) and not splittable_ids
            else F.lit(-1)
        )
        centroids = [cluster.mean for cluster in clusters]
        if splittable_ids:
            candidates_df = assigned_df.filter(F.col("_cluster").isin(splittable_ids))
            farthest_first_df = candidates_df.orderBy(
                F.array_min(distances).desc(), *feature_cols
            )
            centroids.append(list(farthest_first_df.select(*feature_cols).first()))
    raise ConvergenceError(f"k-means did not settle in {MAX_ITERATIONS} iterations")
